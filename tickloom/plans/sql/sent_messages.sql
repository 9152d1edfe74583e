-- The topic with the broker's time as a plain UTC timestamp.
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS sent_at, key, value
FROM tick_messages
