-- uses: enrich_quotes as wire_ticks, encoded_ticks
SELECT 'stock-prices' AS topic, key, value FROM encoded_ticks
