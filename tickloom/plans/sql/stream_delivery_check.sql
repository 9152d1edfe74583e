-- uses: loaded_ticks, stored_ticks
SELECT "partition", "offset", symbol, "timestamp" AS recorded_at, sent_at
FROM loaded_ticks m
WHERE NOT EXISTS (
    SELECT 1 FROM stored_ticks t
    WHERE t.symbol = m.symbol AND t."timestamp" = m."timestamp"
        AND t.processed_at BETWEEN m.sent_at AND m.sent_at + INTERVAL 60 SECOND
)
