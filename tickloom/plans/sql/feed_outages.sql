-- uses: recent_ticks
WITH neighbours AS (
    SELECT lag(recorded_at) OVER (ORDER BY recorded_at) AS silent_from, recorded_at AS silent_to
    FROM recent_ticks
)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM neighbours
WHERE silent_seconds > 300
