-- uses: caught_up_ticks as stored_ticks, data_quality, hourly_prices
SELECT * EXCLUDE (calculated_at)
FROM data_quality JOIN (
    SELECT
        symbol, date_trunc('day', hour)::TIMESTAMP AS date,
        count(*) AS bar_count, sum(update_count)::BIGINT AS bar_ticks
    FROM hourly_prices
    GROUP BY 1, 2
) USING (symbol, date)
