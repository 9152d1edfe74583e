-- uses: linked_ticks
WITH islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY symbol, price ORDER BY number) AS island
    FROM linked_ticks
)
SELECT
    symbol, arg_min(id, number) AS first_id, price,
    min(recorded_at) AS frozen_from, max(recorded_at) AS frozen_to, count(*) AS tick_count
FROM islands
GROUP BY symbol, price, island
HAVING tick_count >= 3 AND frozen_to > frozen_from + INTERVAL 5 MINUTE
