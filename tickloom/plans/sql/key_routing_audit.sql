-- uses: loaded_ticks, sent_messages
WITH routed AS (
    SELECT symbol, key, "partition", count(*) OVER (PARTITION BY symbol, "partition") AS company
    FROM loaded_ticks JOIN sent_messages USING ("partition", "offset")
)
SELECT
    symbol, count(*) AS message_count,
    count(*) FILTER (key IS DISTINCT FROM encode(symbol)) AS wrong_keys,
    count(DISTINCT "partition") AS partition_count,
    first("partition" ORDER BY company DESC, "partition") AS main_partition,
    count(*) - max(company) AS stray_messages
FROM routed
GROUP BY symbol
