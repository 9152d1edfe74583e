-- The quotes with their time as a plain UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(quoted_at)) AS quoted_at)
FROM raw_quotes
