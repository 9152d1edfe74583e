-- uses: enrich_quotes, quote_contract_rejects
SELECT 'published' AS outcome, count(*) AS quote_count FROM enrich_quotes
UNION ALL
SELECT outcome, count(reject_reason)
FROM unnest([
    'missing_symbol', 'unknown_symbol', 'zero_prev_close',
    'missing_time', 'missing_price', 'missing_volume'
]) outcomes (outcome)
LEFT JOIN quote_contract_rejects ON reject_reason = outcome
GROUP BY outcome
