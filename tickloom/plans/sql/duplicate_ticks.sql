-- uses: stage_ticks
SELECT
    symbol, recorded_at, price_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price,
    if(distinct_prices > 1, 'CONFLICT', 'REPEAT') AS kind
FROM stage_ticks
GROUP BY 1, 2, 3
HAVING copies > 1
