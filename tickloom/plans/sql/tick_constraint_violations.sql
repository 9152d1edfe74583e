-- uses: stored_ticks
WITH violations AS (
    SELECT id, 'symbol_required' AS violation FROM stored_ticks WHERE symbol IS NULL
    UNION ALL SELECT id, 'timestamp_required' FROM stored_ticks WHERE "timestamp" IS NULL
    UNION ALL SELECT id, 'price_required' FROM stored_ticks WHERE price IS NULL
    UNION ALL SELECT id, 'symbol_length' FROM stored_ticks WHERE length(symbol) > 10
)
SELECT id, violation, symbol, "timestamp", price FROM violations JOIN stored_ticks USING (id)
