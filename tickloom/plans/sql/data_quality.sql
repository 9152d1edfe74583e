-- uses: recent_ticks
WITH gaps AS (
    SELECT *, epoch_us(recorded_at)
        - epoch_us(lag(recorded_at) OVER (PARTITION BY symbol ORDER BY recorded_at)) AS gap
    FROM recent_ticks
)
SELECT
    symbol,
    date_trunc('day', recorded_at)::TIMESTAMP AS date,
    count(*) AS record_count,
    count(DISTINCT recorded_at) AS unique_timestamps,
    min(recorded_at) AS first_record,
    max(recorded_at) AS last_record,
    min(price) AS min_price,
    max(price) AS max_price,
    (((sum(price) * 20000)::HUGEINT + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(18, 4)
        AS avg_price,
    ((max(gap) + 300000) // 600000 * 0.01)::DECIMAL(18, 2) AS max_gap_minutes,
    count(*) FILTER (abs(change_percent) > 10) AS large_moves,
    CASE WHEN count(*) < 100 THEN 'LOW_VOLUME' WHEN count(*) < 390 THEN 'PARTIAL'
        ELSE 'COMPLETE' END AS completeness_status,
    if(max(gap) > 300000000, 'GAP_DETECTED', 'CONTINUOUS') AS continuity_status,
    if(large_moves > 0, 'ANOMALY_DETECTED', 'NORMAL') AS anomaly_status,
    if(last_record < TIMESTAMP '2024-01-30 17:30:00', 'STALE_DATA', 'FRESH') AS freshness_status,
    TIMESTAMP '2024-01-30 18:30:00' AS calculated_at
FROM gaps
GROUP BY 1, 2
ORDER BY date DESC, symbol
