-- uses: hourly_prices
WITH paired AS (
    SELECT
        b.symbol, b.hour, b.hour_close, p.hour_close AS previous_close,
        (b.hour_close - p.hour_close)::DECIMAL(18, 4) AS close_change,
        nullif((previous_close::DECIMAL(38, 4) * 10000)::HUGEINT, 0) AS base,
        (close_change::DECIMAL(38, 4) * 10000)::HUGEINT * 1000000 AS move
    FROM hourly_prices b
    LEFT JOIN hourly_prices p ON p.symbol = b.symbol AND p.hour = b.hour - INTERVAL 1 HOUR
)
SELECT * EXCLUDE (base, move),
    try_cast(sign(move) * ((2 * abs(move) + base) // (2 * base)) * 0.0001 AS DECIMAL(18, 4))
        AS close_change_percent
FROM paired
