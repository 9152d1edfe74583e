-- The last non-zero price of each symbol and hour.
-- uses: stage_ticks
SELECT
    symbol, date_trunc('hour', recorded_at) AS hour, last(price ORDER BY recorded_at, id) AS close
FROM stage_ticks
WHERE price > 0
GROUP BY 1, 2
