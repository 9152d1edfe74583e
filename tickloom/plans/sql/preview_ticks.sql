-- uses: stored_ticks
SELECT * FROM stored_ticks ORDER BY id LIMIT 10
