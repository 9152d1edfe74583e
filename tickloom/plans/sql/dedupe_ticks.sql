-- uses: stage_ticks
SELECT
    symbol, recorded_at, id, ingested_at, price, volume, change_percent,
    count(*) OVER (PARTITION BY symbol, recorded_at) AS copies
FROM stage_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, recorded_at ORDER BY id) = 1
