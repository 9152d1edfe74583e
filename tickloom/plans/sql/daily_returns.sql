-- uses: stage_ticks
WITH days AS (
    SELECT
        symbol, recorded_at::DATE AS trade_date,
        first(price ORDER BY recorded_at, id) AS day_open,
        last(price ORDER BY recorded_at, id) AS day_close
    FROM stage_ticks
    GROUP BY 1, 2
)
SELECT *,
    lag(trade_date) OVER history AS previous_date,
    lag(day_close) OVER history AS previous_close,
    (day_open - previous_close)::DOUBLE / nullif(previous_close, 0) * 100 AS overnight_percent,
    (day_close - previous_close)::DOUBLE / nullif(previous_close, 0) * 100 AS return_percent
FROM days
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
