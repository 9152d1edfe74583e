-- uses: stored_ticks
SELECT id, symbol, "timestamp", price, CASE
    WHEN symbol IS NULL THEN 'null_symbol'
    WHEN "timestamp" IS NULL THEN 'null_timestamp'
    WHEN price IS NULL THEN 'null_price'
    WHEN NOT isfinite(price) THEN 'price_not_finite'
    WHEN price <= 0 THEN 'price_not_positive'
    WHEN printf('%.15g', price)::DOUBLE >= 1e14 THEN 'price_too_large'
END AS reject_reason
FROM stored_ticks
WHERE reject_reason IS NOT NULL
