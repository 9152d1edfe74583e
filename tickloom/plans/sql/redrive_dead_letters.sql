-- uses: parsed_messages
SELECT
    "partition", "offset", schema_id, fault AS reject_reason, tick.symbol,
    epoch_ms(tick."timestamp") AS "timestamp", tick.price, tick.volume, tick.change,
    tick.change_percent, tick.open AS open_price, tick.high, tick.low, tick.prev_close, venue
FROM parsed_messages
WHERE schema_id <> 1
