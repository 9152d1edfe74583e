-- uses: stage_ticks
WITH latest AS (
    SELECT
        symbol, max(recorded_at) AS last_record, last(price ORDER BY recorded_at, id) AS last_price
    FROM stage_ticks
    GROUP BY 1
)
SELECT
    symbol, prev_close IS NOT NULL AS listed, last_record, last_price,
    (epoch_us(TIMESTAMP '2024-01-30 18:30:00') - epoch_us(last_record)) / 1e6 AS age_seconds,
    CASE WHEN age_seconds > 3600 THEN 'STALE_DATA' WHEN age_seconds <= 3600 THEN 'FRESH'
        ELSE 'NO_DATA' END AS freshness_status
FROM latest FULL JOIN symbol_lookup USING (symbol)
