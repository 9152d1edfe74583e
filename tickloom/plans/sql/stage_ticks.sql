-- uses: stored_ticks
SELECT
    md5(t.symbol || '-' || t."timestamp"::VARCHAR || '+00') AS price_id,
    t.symbol,
    t."timestamp" AS recorded_at,
    t.processed_at AS ingested_at,
    try_cast(printf('%.15g', t.price) AS DECIMAL(18, 4)) AS price,
    try_cast(printf('%.15g', t.open_price) AS DECIMAL(18, 4)) AS open_price,
    try_cast(printf('%.15g', t.high) AS DECIMAL(18, 4)) AS high,
    try_cast(printf('%.15g', t.low) AS DECIMAL(18, 4)) AS low,
    try_cast(printf('%.15g', t.prev_close) AS DECIMAL(18, 4)) AS prev_close,
    try_cast(printf('%.15g', t.change) AS DECIMAL(18, 4)) AS price_change,
    try_cast(printf('%.15g', t.change_percent) AS DECIMAL(18, 4)) AS change_percent,
    t.volume,
    try_cast(printf('%.15g', t.high - t.low) AS DECIMAL(18, 4)) AS daily_range,
    try_cast(printf('%.15g', (t.high - t.low) / t.price * 100) AS DECIMAL(18, 4)) AS volatility_pct,
    t.id
FROM stored_ticks t
WHERE t.symbol IS NOT NULL AND t."timestamp" IS NOT NULL AND t.price > 0
    AND try_cast(printf('%.15g', t.price) AS DECIMAL(18, 4)) IS NOT NULL
