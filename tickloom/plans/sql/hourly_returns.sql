-- Pairs of closes one hour apart.
-- uses: hourly_closes
SELECT
    c.symbol, c.hour, c.close::DOUBLE AS close, p.close::DOUBLE AS previous_close,
    ln(c.close::DOUBLE / p.close::DOUBLE) AS log_return
FROM hourly_closes c
JOIN hourly_closes p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR
