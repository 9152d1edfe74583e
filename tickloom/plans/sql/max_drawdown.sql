-- uses: stage_ticks
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY recorded_at, id) AS peak
    FROM stage_ticks
    WHERE price > 0
)
SELECT
    symbol, (peak - price)::DOUBLE / peak::DOUBLE * 100 AS drawdown_percent,
    min(recorded_at) OVER (PARTITION BY symbol, peak) AS peak_at, peak AS peak_price,
    recorded_at AS trough_at, price AS trough_price
FROM falls
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY (price::DECIMAL(38, 4) * 10000)::DOUBLE / (peak::DECIMAL(38, 4) * 10000)::DOUBLE,
        recorded_at, id
) = 1
