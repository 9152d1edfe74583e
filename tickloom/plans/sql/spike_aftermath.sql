-- uses: stage_ticks, price_spikes
SELECT
    s.id, s.symbol, s.recorded_at, s.price, s.previous_price,
    count(f.id) AS follower_count,
    last(f.price ORDER BY f.recorded_at, f.id) AS last_price,
    min(f.recorded_at)
        FILTER (abs(f.price - s.previous_price)::DECIMAL(38, 4) * 10 <= s.previous_price)
        AS reverted_at
FROM price_spikes s
LEFT JOIN stage_ticks f ON f.symbol = s.symbol
    AND (f.recorded_at, f.id) > (s.recorded_at, s.id)
    AND f.recorded_at <= s.recorded_at + INTERVAL 1 HOUR
GROUP BY 1, 2, 3, 4, 5
