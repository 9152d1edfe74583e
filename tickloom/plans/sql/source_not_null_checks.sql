WITH counted AS (
    SELECT 'symbol' AS column_name, count(*) - count(symbol) AS failures FROM stock_prices
    UNION ALL SELECT 'timestamp', count(*) - count("timestamp") FROM stock_prices
    UNION ALL SELECT 'price', count(*) - count(price) FROM stock_prices
)
SELECT *, if(failures > 0, 'warn', 'pass') AS status FROM counted
