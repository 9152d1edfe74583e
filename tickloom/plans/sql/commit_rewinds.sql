-- uses: distinct_commits
WITH rewinds AS (
    SELECT
        consumer_group, "partition", committed_at,
        lag(next_offset) OVER (
            PARTITION BY consumer_group, "partition" ORDER BY committed_at, next_offset
        ) AS from_offset,
        next_offset AS to_offset
    FROM distinct_commits
    QUALIFY to_offset < from_offset
)
SELECT *, (
    SELECT count(*) FROM tick_messages m
    WHERE m."partition" = r."partition" AND "offset" >= to_offset AND "offset" < from_offset
) AS replayed_messages
FROM rewinds r
