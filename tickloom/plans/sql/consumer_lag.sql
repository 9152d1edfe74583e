-- uses: sent_messages, committed_positions
SELECT
    consumer_group, "partition", next_offset,
    max("offset") + 1 AS end_offset,
    greatest(end_offset - coalesce(next_offset, min("offset")), 0) AS lag,
    count(*) FILTER (next_offset IS NULL OR "offset" >= next_offset) AS pending_messages,
    min(sent_at) FILTER (next_offset IS NULL OR "offset" >= next_offset) AS oldest_pending,
    coalesce(next_offset < min("offset"), false) AS behind_retention
FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits))
    AS consumer_group FROM sent_messages)
LEFT JOIN committed_positions USING (consumer_group, "partition")
GROUP BY 1, 2, 3
