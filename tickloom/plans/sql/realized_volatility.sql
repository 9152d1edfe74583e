-- uses: stage_ticks
WITH closes AS (
    SELECT
        symbol, time_bucket(INTERVAL 5 MINUTE, recorded_at) AS bucket,
        last(price ORDER BY recorded_at, id)::DOUBLE AS close, max(volatility_pct) AS volatility
    FROM stage_ticks
    WHERE price > 0
    GROUP BY 1, 2
), moves AS (
    SELECT *,
        ln(close / lag(close) OVER (PARTITION BY symbol, bucket::DATE ORDER BY bucket)) AS move
    FROM closes
)
SELECT
    symbol, bucket::DATE AS trade_date, count(move) AS return_count,
    100 * sqrt(sum(move * move)) AS realized_volatility_pct, max(volatility) AS max_volatility_pct
FROM moves
GROUP BY 1, 2
