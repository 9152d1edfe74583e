-- uses: hourly_prices
SELECT
    symbol, hour, hour_close,
    if(count(*) OVER recent = 20, avg(hour_close::DOUBLE) OVER recent, NULL) AS moving_average,
    moving_average + 2 * stddev_pop(hour_close) OVER recent AS upper_band,
    moving_average - 2 * stddev_pop(hour_close) OVER recent AS lower_band
FROM hourly_prices
WINDOW recent AS (PARTITION BY symbol ORDER BY hour ROWS 19 PRECEDING)
