-- uses: hourly_closes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER history AS n, (close - lag(close) OVER history)::DOUBLE AS move
    FROM hourly_closes
    WINDOW history AS (PARTITION BY symbol ORDER BY hour)
), averages (symbol, hour, close, n, ema_12, ema_26, gain, loss) AS (
    SELECT symbol, hour, close, n, close::DOUBLE, close::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT
        c.symbol, c.hour, c.close, c.n,
        ema_12 + (c.close - ema_12) * 2 / 13,
        ema_26 + (c.close - ema_26) * 2 / 27,
        (if(c.n <= 15, 14, 13) * gain + greatest(move, 0)) / 14,
        (if(c.n <= 15, 14, 13) * loss + greatest(-move, 0)) / 14
    FROM averages a JOIN numbered c ON c.symbol = a.symbol AND c.n = a.n + 1
)
SELECT
    symbol, hour, close, ema_12, ema_26,
    if(n >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
FROM averages
