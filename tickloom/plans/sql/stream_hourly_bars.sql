-- uses: stage_ticks as bar_ticks, hourly_bars
SELECT * FROM hourly_bars
WHERE hour + INTERVAL 70 MINUTE <= (SELECT max(recorded_at) FROM bar_ticks)
