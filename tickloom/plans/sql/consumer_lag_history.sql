-- uses: sent_messages, distinct_commits
WITH checks AS (
    SELECT DISTINCT date_trunc('hour', sent_at) + INTERVAL 1 HOUR AS check_time FROM sent_messages
), extents AS (
    SELECT
        check_time, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
        unnest((SELECT list(DISTINCT consumer_group) FROM distinct_commits)) AS consumer_group
    FROM checks JOIN sent_messages ON sent_at < check_time
    GROUP BY 1, 2
), lags AS (
    SELECT consumer_group, check_time, greatest(0, end_offset - coalesce((
        SELECT last(next_offset ORDER BY committed_at, next_offset) FROM distinct_commits c
        WHERE c.consumer_group = e.consumer_group AND c."partition" = e."partition"
            AND committed_at < check_time
    ), start_offset)) AS lag
    FROM extents e
)
SELECT
    consumer_group, check_time, sum(lag)::BIGINT AS total_lag, max(lag) AS max_lag,
    count(*) FILTER (lag > 0) AS lagging_partitions
FROM lags
GROUP BY 1, 2
