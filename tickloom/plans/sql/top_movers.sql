-- uses: hourly_prices
SELECT
    hour,
    if(hour_change_percent > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY hour, side ORDER BY abs(hour_change_percent) DESC, symbol))
        ::INTEGER AS place,
    symbol, hour_close, hour_change_percent
FROM hourly_prices
WHERE hour_change_percent <> 0
QUALIFY place <= 5
