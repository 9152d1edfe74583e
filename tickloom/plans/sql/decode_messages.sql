-- uses: parsed_messages
SELECT
    "partition", "offset", schema_id,
    if(schema_id <> 1, 'unknown_schema', fault) AS reject_reason,
    unnest(if(schema_id = 1, tick, NULL))
FROM parsed_messages
