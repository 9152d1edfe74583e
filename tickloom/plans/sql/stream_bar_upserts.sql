-- uses: stage_ticks as bar_ticks, hourly_bars
SELECT * FROM hourly_bars
