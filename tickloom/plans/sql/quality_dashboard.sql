-- uses: data_quality
SELECT
    day::DATE AS trade_date,
    count(symbol) AS symbol_count,
    coalesce(sum(record_count), 0)::BIGINT AS tick_count,
    coalesce(sum(record_count - unique_timestamps), 0)::BIGINT AS duplicate_ticks,
    count(*) FILTER (completeness_status = 'LOW_VOLUME') AS low_volume,
    count(*) FILTER (completeness_status = 'PARTIAL') AS partial,
    count(*) FILTER (completeness_status = 'COMPLETE') AS complete,
    count(*) FILTER (continuity_status = 'GAP_DETECTED') AS gap_detected,
    count(*) FILTER (anomaly_status = 'ANOMALY_DETECTED') AS anomaly_detected,
    count(*) FILTER (freshness_status = 'STALE_DATA') AS stale_data,
    (SELECT count(*) FROM symbol_lookup
        WHERE symbol NOT IN (SELECT symbol FROM data_quality WHERE date = day)) AS silent_symbols
FROM generate_series(TIMESTAMP '2024-01-23', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) days (day)
LEFT JOIN data_quality ON date = day
GROUP BY day
