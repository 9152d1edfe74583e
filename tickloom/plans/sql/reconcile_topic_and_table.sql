-- uses: loaded_ticks, stored_ticks
WITH per_tick AS (
    SELECT symbol, "timestamp", coalesce(sent, 0) AS m, coalesce(kept, 0) AS s
    FROM (SELECT symbol, "timestamp", count(*) AS sent FROM loaded_ticks GROUP BY 1, 2)
    FULL JOIN (SELECT symbol, "timestamp", count(*) AS kept FROM stored_ticks GROUP BY 1, 2)
        USING (symbol, "timestamp")
)
SELECT
    symbol, "timestamp"::DATE AS trade_date, sum(m)::BIGINT AS published, sum(s)::BIGINT AS stored,
    sum(greatest(m - s, 0))::BIGINT AS missing, sum(greatest(s - m, 0))::BIGINT AS surplus
FROM per_tick
WHERE symbol IS NOT NULL AND "timestamp" >= TIMESTAMP '2024-01-28'
GROUP BY 1, 2
