-- The latest commit of each group in each partition.
SELECT
    consumer_group, "partition", last(next_offset ORDER BY committed_at, next_offset) AS next_offset
FROM consumer_commits
GROUP BY 1, 2
