-- uses: enrich_quotes
SELECT
    symbol, epoch_ms("timestamp")::DATE AS trade_date, count(*) AS large_moves,
    epoch_ms(min("timestamp")) AS first_at, epoch_ms(max("timestamp")) AS last_at,
    max(abs(change_percent)) AS max_abs_change_percent
FROM enrich_quotes
WHERE price > 0 AND isfinite(price) AND isfinite(change_percent) AND abs(change_percent) > 10
GROUP BY 1, 2
