-- uses: recent_ticks as bar_ticks, hourly_bars
SELECT *, TIMESTAMP '2024-01-30 18:30:00' AS calculated_at
FROM hourly_bars
ORDER BY hour DESC, symbol
