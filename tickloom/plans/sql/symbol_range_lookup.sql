-- uses: stored_ticks
SELECT * FROM stored_ticks
WHERE symbol = 'ZORVAX'
    AND "timestamp" >= TIMESTAMP '2024-01-25 14:30:00'
    AND "timestamp" < TIMESTAMP '2024-01-26 21:00:00'
ORDER BY "timestamp", id
