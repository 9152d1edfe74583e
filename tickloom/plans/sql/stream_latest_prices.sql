-- uses: loaded_ticks
SELECT
    symbol, "timestamp" AS recorded_at, price, volume, change_percent,
    count(*) OVER (PARTITION BY symbol) AS tick_count
FROM loaded_ticks
WHERE price > 0 AND isfinite(price)
QUALIFY row_number()
    OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
