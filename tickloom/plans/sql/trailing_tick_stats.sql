-- uses: stage_ticks
SELECT
    id, symbol, recorded_at, price,
    count(*) OVER recent AS window_ticks,
    avg(price::DOUBLE) OVER recent AS mean_price,
    min(price) OVER recent AS low_price,
    max(price) OVER recent AS high_price
FROM stage_ticks
WINDOW recent AS (PARTITION BY symbol ORDER BY recorded_at RANGE INTERVAL 5 MINUTE PRECEDING)
