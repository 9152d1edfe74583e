-- The stored ticks, and those that the topic holds beyond the loader's commits.
-- uses: loaded_ticks, ingest_from_commits
SELECT * REPLACE (
    make_timestamp(epoch_us("timestamp")) AS "timestamp",
    make_timestamp(epoch_us(processed_at)) AS processed_at
)
FROM stock_prices
UNION ALL BY NAME
SELECT * FROM loaded_ticks SEMI JOIN ingest_from_commits USING ("partition", "offset")
