-- uses: loaded_ticks, committed_positions
SELECT t."partition", "offset", symbol, "timestamp", price, volume
FROM loaded_ticks t
LEFT JOIN committed_positions p
    ON p."partition" = t."partition" AND consumer_group = 'stock-price-processor'
WHERE next_offset IS NULL OR "offset" >= next_offset
