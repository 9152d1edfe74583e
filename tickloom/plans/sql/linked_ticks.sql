-- Staged ticks with their number within the symbol, and the time and price of the one before.
-- uses: stage_ticks
SELECT *,
    row_number() OVER history AS number,
    lag(recorded_at) OVER history AS previous_at,
    lag(price) OVER history AS previous_price
FROM stage_ticks
WINDOW history AS (PARTITION BY symbol ORDER BY recorded_at, id)
