-- uses: loaded_ticks, stored_ticks
SELECT
    symbol, "timestamp", price, volume, change, change_percent, open_price, high, low, prev_close,
    "partition", "offset"
FROM loaded_ticks ANTI JOIN stored_ticks USING (symbol, "timestamp")
QUALIFY row_number()
    OVER (PARTITION BY symbol, "timestamp" ORDER BY sent_at, "partition", "offset") = 1
