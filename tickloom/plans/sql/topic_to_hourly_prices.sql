-- uses: loaded_ticks as stored_ticks, hourly_prices
SELECT * FROM hourly_prices
