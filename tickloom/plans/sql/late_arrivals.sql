-- uses: stage_ticks
SELECT
    symbol, recorded_at::DATE AS trade_date, count(*) AS tick_count,
    count(*) FILTER (ingested_at > recorded_at + INTERVAL 60 SECOND) AS late_count,
    max(epoch_us(ingested_at) - epoch_us(recorded_at)) / 1e6 AS max_delay_seconds
FROM stage_ticks
GROUP BY 1, 2
