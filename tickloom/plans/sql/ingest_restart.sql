-- uses: loaded_ticks
SELECT
    "partition", "offset", symbol, "timestamp", price, volume,
    if(sent_at < TIMESTAMP '2024-01-29 18:00:00', 1, 2) AS phase
FROM loaded_ticks
