WITH described AS (
    SELECT *,
        "offset" - lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS hole,
        count(key) OVER (PARTITION BY "partition", key) AS key_messages
    FROM tick_messages
)
SELECT
    "partition", count(*) AS message_count,
    min("offset") AS first_offset, max("offset") AS last_offset,
    coalesce(sum(hole), 0)::BIGINT AS missing_offsets, count(*) FILTER (hole > 0) AS offset_gaps,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
    first(key ORDER BY key_messages DESC, key) AS top_key, max(key_messages) AS top_key_messages
FROM described
GROUP BY 1
