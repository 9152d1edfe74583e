-- uses: stage_ticks
SELECT
    bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), recorded_at) AS bar_start,
    first(price ORDER BY recorded_at, id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY recorded_at, id) AS close, max(volume) AS volume, count(*) AS tick_count
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS bar_minutes FROM stage_ticks)
GROUP BY 1, 2, 3
