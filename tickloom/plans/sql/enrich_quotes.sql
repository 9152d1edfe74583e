WITH joined AS (
    SELECT
        q.symbol,
        (epoch_us(quoted_at) - (epoch_us(quoted_at) % 1000 + 1000) % 1000) // 1000 AS "timestamp",
        volume,
        list_transform(
            [price, price - prev_close, (price - prev_close) / prev_close * 100,
                open, high, low, prev_close],
            lambda x: if(
                abs(x) < 1e13, try_cast(printf('%.15g', x) AS DECIMAL(18, 4))::VARCHAR::DOUBLE, x
            )
        ) AS rounded
    FROM raw_quotes q JOIN symbol_lookup s ON q.symbol = s.symbol
    WHERE prev_close <> 0 AND quoted_at IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
)
SELECT
    symbol, "timestamp", rounded[1] AS price, volume, rounded[2] AS change,
    rounded[3] AS change_percent, rounded[4] AS open, rounded[5] AS high, rounded[6] AS low,
    rounded[7] AS prev_close
FROM joined
