-- uses: stage_ticks
WITH arrivals AS (
    SELECT epoch_us(max(recorded_at) OVER (
        ORDER BY ingested_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch_us(recorded_at) AS disorder
    FROM stage_ticks
    WHERE ingested_at IS NOT NULL
), counted AS (
    SELECT
        wait_seconds,
        (SELECT count(*) FROM arrivals) AS tick_count,
        (SELECT count(*) FROM arrivals WHERE disorder > wait_seconds * 1e6) AS late_ticks
    FROM unnest([0, 10, 60, 600, 3600, 86400]) waits (wait_seconds)
)
SELECT *, late_ticks / nullif(tick_count, 0) AS late_share FROM counted
