-- uses: parsed_messages
SELECT
    schema_id, sent_at::DATE AS sent_date, count(*) AS message_count,
    count(*) - count(fault) AS readable_messages,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM parsed_messages
WHERE schema_id IS NOT NULL
GROUP BY 1, 2
