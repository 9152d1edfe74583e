-- uses: stage_ticks
WITH judged AS (
    SELECT
        id, t.symbol, recorded_at,
        high < low AS high_below_low,
        price > high AS price_above_high,
        price < low AS price_below_low,
        volume < 0 AS negative_volume,
        abs(price_change::DECIMAL(38, 4) - price + t.prev_close) > 0.0002 AS change_mismatch,
        t.prev_close <> 0 AND 20 * abs(
            change_percent::DECIMAL(19, 4) * t.prev_close
            - (price::DECIMAL(38, 4) - t.prev_close) * 100
        ) > abs(t.prev_close) AS percent_mismatch,
        s.symbol IS NULL AS unlisted_symbol,
        t.prev_close <> try_cast(printf('%.15g', s.prev_close) AS DECIMAL(18, 4))
            AS prev_close_mismatch
    FROM stage_ticks t LEFT JOIN symbol_lookup s ON t.symbol = s.symbol
)
SELECT id, rule, symbol, recorded_at
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (id, symbol, recorded_at)) INTO NAME rule VALUE failed)
WHERE failed
