-- uses: linked_ticks
WITH weighted AS (
    SELECT *,
        (epoch_us(recorded_at) - epoch_us(previous_at)) / 3e8 AS half_lives,
        coalesce(pow(0.5, half_lives), 0) AS old_weight,
        -- This equals 1 - old_weight, without losing digits when the gap is tiny.
        coalesce(tanh(half_lives * ln(2) / 2) * (1 + old_weight), 1) AS new_weight
    FROM linked_ticks
), smoothed AS (
    SELECT
        symbol,
        unnest(list({id: id, recorded_at: recorded_at, price: price} ORDER BY number)) AS tick,
        unnest(list_reduce(
            list([old_weight, new_weight * price] ORDER BY number),
            lambda done, step: done || [step[1] * done[-1] + step[2]],
            [0::DOUBLE]
        )[2:]) AS smoothed_price
    FROM weighted
    GROUP BY symbol
)
SELECT tick.id, symbol, tick.recorded_at, tick.price, smoothed_price FROM smoothed
