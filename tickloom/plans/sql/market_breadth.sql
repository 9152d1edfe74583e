-- uses: hourly_prices
WITH hours AS (
    SELECT
        hour,
        count(*) FILTER (hour_change > 0) AS advancers,
        count(*) FILTER (hour_change < 0) AS decliners,
        count(*) FILTER (hour_change = 0) AS unchanged,
        median(hour_change_percent::DECIMAL(30, 5))::DOUBLE AS median_change_percent
    FROM hourly_prices
    GROUP BY 1
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY hour))::BIGINT AS advance_decline_line
FROM hours
