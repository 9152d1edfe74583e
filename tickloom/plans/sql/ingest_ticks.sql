-- uses: loaded_ticks
SELECT * EXCLUDE (id, sent_at, processed_at) FROM loaded_ticks
