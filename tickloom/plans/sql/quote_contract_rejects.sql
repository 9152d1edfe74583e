-- uses: polled_quotes
SELECT q.*, CASE
    WHEN q.symbol IS NULL THEN 'missing_symbol'
    WHEN s.symbol IS NULL THEN 'unknown_symbol'
    WHEN prev_close = 0 THEN 'zero_prev_close'
    WHEN quoted_at IS NULL THEN 'missing_time'
    WHEN price IS NULL THEN 'missing_price'
    WHEN volume IS NULL THEN 'missing_volume'
END AS reject_reason
FROM polled_quotes q LEFT JOIN symbol_lookup s ON q.symbol = s.symbol
WHERE reject_reason IS NOT NULL
