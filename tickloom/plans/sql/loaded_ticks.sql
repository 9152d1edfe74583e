-- The tick table that loading the whole topic gives, with the time each message was sent.
-- uses: parsed_messages
SELECT
    row_number() OVER (ORDER BY "partition", "offset") AS id, sent_at, sent_at AS processed_at,
    "partition", "offset", tick.symbol, epoch_ms(tick."timestamp") AS "timestamp", tick.price,
    tick.volume, tick.change, tick.change_percent, tick.open AS open_price, tick.high, tick.low,
    tick.prev_close
FROM parsed_messages
WHERE schema_id = 1 AND fault IS NULL
