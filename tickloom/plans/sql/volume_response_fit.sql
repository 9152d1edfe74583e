-- uses: stage_ticks
SELECT
    symbol, count(*) AS tick_count,
    regr_slope(ln(volume), abs(change_percent)) AS slope,
    regr_intercept(ln(volume), abs(change_percent)) AS intercept,
    if(count(DISTINCT volume) > 1, corr(ln(volume), abs(change_percent)) ** 2, NULL) AS r_squared
FROM stage_ticks
WHERE volume > 0 AND abs(change_percent) <= 10
GROUP BY symbol
HAVING tick_count >= 20 AND count(DISTINCT abs(change_percent)) > 1
