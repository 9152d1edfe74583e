-- uses: stage_ticks
WITH centred AS (
    SELECT *, median(price::DECIMAL(30, 6)) OVER (PARTITION BY symbol, recorded_at::DATE) AS centre
    FROM stage_ticks
), spread AS (
    SELECT *, median(abs(price - centre)) OVER one_day AS deviation, count(*) OVER one_day AS ticks
    FROM centred
    WINDOW one_day AS (PARTITION BY symbol, recorded_at::DATE)
)
SELECT
    id, symbol, recorded_at, price,
    centre::DOUBLE AS median_price, deviation::DOUBLE AS median_deviation
FROM spread
WHERE ticks >= 5 AND deviation > 0 AND abs(price - centre) > 10 * deviation
