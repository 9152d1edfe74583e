-- uses: sent_messages, decode_messages
WITH placed AS (
    SELECT
        "partition", "offset", sent_at, reject_reason IS NULL AS is_tick,
        max("offset") FILTER (sent_at < TIMESTAMP '2024-01-29 18:00:00')
            OVER (PARTITION BY "partition") AS paused_at
    FROM sent_messages JOIN decode_messages USING ("partition", "offset")
), checked AS (
    SELECT *, check_number = 2 OR coalesce("offset" <= paused_at, false) AS is_read
    FROM placed, (VALUES (1), (2)) checks (check_number)
)
SELECT
    check_number, "partition",
    max("offset") FILTER (is_read) + 1 AS next_offset,
    max("offset") + 1 AS end_offset,
    end_offset - coalesce(next_offset, min("offset")) AS lag,
    count(*) FILTER (NOT is_read) AS pending_messages,
    min(sent_at) FILTER (NOT is_read) AS oldest_pending,
    count(*) FILTER (is_read AND is_tick) AS stored_ticks
FROM checked
GROUP BY 1, 2
