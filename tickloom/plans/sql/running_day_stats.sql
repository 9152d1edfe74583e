-- uses: stage_ticks
SELECT
    id, symbol, recorded_at, price,
    row_number() OVER so_far AS tick_number,
    first(price) OVER so_far AS day_open,
    max(price) OVER so_far AS day_high,
    min(price) OVER so_far AS day_low,
    (sum(if(volume > 0, volume, 0)) OVER so_far)::DECIMAL(38, 0) AS day_volume
FROM stage_ticks
WINDOW so_far AS (PARTITION BY symbol, recorded_at::DATE ORDER BY recorded_at, id)
