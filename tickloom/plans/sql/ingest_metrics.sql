-- uses: sent_messages, decode_messages
WITH sized AS (
    SELECT coalesce(reject_reason, 'saved') AS outcome, coalesce(octet_length(value), 0) AS size
    FROM sent_messages JOIN decode_messages USING ("partition", "offset")
)
SELECT outcome, count(size) AS message_count, coalesce(sum(size), 0)::BIGINT AS value_bytes
FROM unnest([
    'saved', 'empty', 'bad_header', 'unknown_schema', 'bad_body', 'bad_timestamp', 'long_symbol'
]) outcomes (outcome)
LEFT JOIN sized USING (outcome)
GROUP BY outcome
