-- uses: linked_ticks
SELECT
    id, symbol, recorded_at, previous_at,
    (epoch_us(recorded_at) - epoch_us(previous_at)) / 1e6 AS gap_seconds,
    coalesce(gap_seconds > 300, false) AS is_gap
FROM linked_ticks
