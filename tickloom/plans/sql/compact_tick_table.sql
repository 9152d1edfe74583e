-- uses: stored_ticks
SELECT *, "timestamp"::DATE AS trade_date FROM stored_ticks
