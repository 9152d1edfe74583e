-- uses: stage_ticks
WITH held AS (
    SELECT *, date_trunc('hour', recorded_at) AS hour,
        epoch_us(coalesce(
            lead(recorded_at) OVER (PARTITION BY symbol, hour ORDER BY recorded_at, id),
            hour + INTERVAL 1 HOUR
        )) - epoch_us(recorded_at) AS duration
    FROM stage_ticks
)
SELECT
    symbol, hour,
    coalesce(sum(volume) FILTER (volume > 0), 0)::DECIMAL(38, 0) AS total_volume,
    sum(price::DOUBLE * volume) FILTER (volume > 0) / total_volume AS vwap,
    sum(price::DOUBLE * duration) / sum(duration) AS twap
FROM held
GROUP BY 1, 2
