-- The ticks of yesterday's and of today's model run, told apart by a letter before the symbol.
-- uses: stage_ticks, recent_ticks
SELECT * REPLACE ('y' || symbol AS symbol)
FROM stage_ticks
WHERE ingested_at < TIMESTAMP '2024-01-29 18:30:00' AND recorded_at >= TIMESTAMP '2024-01-22 18:30:00'
UNION ALL
SELECT * REPLACE ('t' || symbol AS symbol) FROM recent_ticks
