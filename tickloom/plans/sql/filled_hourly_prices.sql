-- uses: hourly_prices
WITH grid AS (
    SELECT symbol,
        unnest(generate_series(min(hour), TIMESTAMP '2024-01-30 18:00:00', INTERVAL 1 HOUR)) AS hour
    FROM hourly_prices
    GROUP BY 1
)
SELECT
    g.symbol, g.hour, hour_close AS close, b.hour AS source_hour,
    if(b.hour = g.hour, update_count, 0) AS update_count, b.hour < g.hour AS filled
FROM grid g ASOF JOIN hourly_prices b ON g.symbol = b.symbol AND g.hour >= b.hour
