-- uses: hourly_returns
SELECT
    symbol, count(*) AS pair_count,
    regr_slope(ln(close), ln(previous_close)) AS slope,
    regr_intercept(ln(close), ln(previous_close)) AS intercept,
    CASE WHEN slope > 0.001 AND slope < 0.999 THEN ln(0.5) / ln(slope) END AS half_life_hours
FROM hourly_returns
GROUP BY symbol
HAVING pair_count >= 20 AND count(DISTINCT previous_close) > 1
