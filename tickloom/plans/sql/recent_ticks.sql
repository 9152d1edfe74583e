-- The staged ticks of the seven days before 2024-01-30 18:30.
-- uses: stage_ticks
SELECT * FROM stage_ticks WHERE recorded_at >= TIMESTAMP '2024-01-23 18:30:00'
