-- uses: linked_ticks
WITH numbered AS (
    SELECT *, count(*) FILTER (recorded_at > previous_at + INTERVAL 5 MINUTE)
        OVER (PARTITION BY symbol ORDER BY number) AS session
    FROM linked_ticks
)
SELECT
    symbol, min(recorded_at) AS session_start, max(recorded_at) AS session_end,
    count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price
FROM numbered
GROUP BY symbol, session
