-- uses: compact_tick_table
SELECT *, max(CASE
    WHEN processed_at >= TIMESTAMP '2024-01-30 12:00:00' THEN 2
    WHEN processed_at >= TIMESTAMP '2024-01-29 18:30:00' THEN 1
    ELSE 0
END) OVER (PARTITION BY trade_date) AS last_fold
FROM compact_tick_table
