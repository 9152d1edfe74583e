-- uses: stage_ticks
WITH judged AS (
    SELECT *, date_trunc('hour', recorded_at) AS hour,
        coalesce(ingested_at > hour + INTERVAL 70 MINUTE, false) AS late
    FROM stage_ticks
)
SELECT
    symbol, hour,
    count(*) FILTER (NOT late) AS on_time_ticks,
    count(*) FILTER (late) AS late_ticks,
    first(price ORDER BY recorded_at, id) FILTER (NOT late) AS first_open,
    max(price) FILTER (NOT late) AS first_high,
    min(price) FILTER (NOT late) AS first_low,
    last(price ORDER BY recorded_at, id) FILTER (NOT late) AS first_close,
    first(price ORDER BY recorded_at, id) AS final_open,
    max(price) AS final_high,
    min(price) AS final_low,
    last(price ORDER BY recorded_at, id) AS final_close,
    on_time_ticks = 0 OR first_open <> final_open OR first_high <> final_high
        OR first_low <> final_low OR first_close <> final_close AS changed
FROM judged
GROUP BY 1, 2
HAVING late_ticks > 0
