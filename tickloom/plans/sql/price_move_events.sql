-- uses: stage_ticks
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY recorded_at, id) AS number
    FROM stage_ticks
    WHERE price > 0
), kept AS (
    SELECT unnest(list_reduce(
        list([{id: id, level: price::DECIMAL(38, 4)}] ORDER BY number),
        lambda events, tick: if(
            abs(tick[1].level - events[-1].level) * 100 >= events[-1].level, events || tick, events
        )
    ), recursive := true)
    FROM numbered
    GROUP BY symbol
)
SELECT
    id, symbol, row_number() OVER history AS event_number, recorded_at, price,
    coalesce(sign(price - lag(price) OVER history), 0)::INTEGER AS direction,
    coalesce(number - lag(number) OVER history - 1, 0) AS ticks_skipped
FROM numbered SEMI JOIN kept USING (id)
WINDOW history AS (PARTITION BY symbol ORDER BY number)
