-- The tick table with its times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us("timestamp")) AS "timestamp",
    make_timestamp(epoch_us(processed_at)) AS processed_at
)
FROM stock_prices
