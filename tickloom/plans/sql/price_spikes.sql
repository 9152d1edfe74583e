-- uses: linked_ticks
SELECT
    id, symbol, recorded_at, price, previous_at, previous_price,
    (price - previous_price)::DOUBLE / previous_price::DOUBLE * 100 AS move_percent
FROM linked_ticks
WHERE previous_price > 0 AND abs(price - previous_price)::DECIMAL(38, 4) * 10 > previous_price
