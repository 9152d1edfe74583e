-- uses: sent_messages, decode_messages
SELECT m.*, reject_reason
FROM sent_messages m JOIN decode_messages USING ("partition", "offset")
WHERE reject_reason IS NOT NULL
