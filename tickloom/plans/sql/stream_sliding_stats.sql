-- uses: stage_ticks
SELECT
    symbol, time_bucket(INTERVAL 15 MINUTE, recorded_at) - to_minutes(back) AS window_start,
    count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price,
    avg(price::DOUBLE) AS mean_price, count(*) FILTER (abs(change_percent) > 10) AS large_moves
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stage_ticks)
GROUP BY 1, 2
