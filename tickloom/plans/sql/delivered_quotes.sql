-- The tick table that publishing and loading all quotes gives.
-- uses: enrich_quotes
SELECT
    * REPLACE (epoch_ms("timestamp") AS "timestamp"),
    row_number() OVER () AS id, open AS open_price, NULL::TIMESTAMP AS processed_at
FROM enrich_quotes
WHERE length(symbol) <= 10
