-- Hourly bars of whichever staged ticks go by the name bar_ticks.
WITH measured AS (
    SELECT
        symbol,
        date_trunc('hour', recorded_at) AS hour,
        first(price ORDER BY recorded_at, id) AS hour_open,
        max(price) AS hour_high,
        min(price) AS hour_low,
        last(price ORDER BY recorded_at, id) AS hour_close,
        max(volume) AS volume,
        (sum(change_percent) * 10000)::HUGEINT AS change_units,
        nullif(count(change_percent), 0) AS changes,
        count(*) AS update_count,
        max(volatility_pct) AS max_volatility_pct,
        nullif((hour_open::DECIMAL(38, 4) * 10000)::HUGEINT, 0) AS open_units,
        ((hour_close - hour_open)::DECIMAL(38, 4) * 10000)::HUGEINT * 1000000 AS move_units
    FROM bar_ticks
    GROUP BY 1, 2
)
SELECT
    symbol, hour, hour_open, hour_high, hour_low, hour_close, volume,
    try_cast(
        sign(change_units) * ((2 * abs(change_units) + changes) // (2 * changes)) * 0.0001
        AS DECIMAL(18, 4)
    ) AS avg_change_percent,
    update_count,
    max_volatility_pct,
    (hour_close - hour_open)::DECIMAL(18, 4) AS hour_change,
    try_cast(
        sign(move_units) * ((2 * abs(move_units) + open_units) // (2 * open_units)) * 0.0001
        AS DECIMAL(18, 4)
    ) AS hour_change_percent
FROM measured
