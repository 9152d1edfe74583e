-- uses: polled_quotes, stage_ticks
WITH quotes AS MATERIALIZED (
    SELECT symbol, quoted_at, price AS quote_price, row_number() OVER () AS quote
    FROM polled_quotes
    WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND price > 0 AND isfinite(price)
)
SELECT
    q.symbol, quoted_at, quote_price, id AS tick_id, recorded_at, price AS tick_price,
    quote_price / nullif(price, 0)::DOUBLE AS price_ratio
FROM quotes q
LEFT JOIN stage_ticks t
    ON t.symbol = q.symbol AND recorded_at BETWEEN quoted_at - INTERVAL 5 MINUTE AND quoted_at
QUALIFY row_number() OVER (PARTITION BY quote ORDER BY recorded_at DESC, id DESC) = 1
