-- uses: loaded_ticks, stored_ticks
WITH target AS (
    SELECT symbol, "timestamp", first(
        struct_pack(price, volume, change, change_percent, open_price, high, low, prev_close)
        ORDER BY id
    ) AS stored
    FROM stored_ticks
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1, 2
), source AS (
    SELECT symbol, "timestamp", last(
        struct_pack(price, volume, change, change_percent, open_price, high, low, prev_close)
        ORDER BY sent_at, "partition", "offset"
    ) AS revised
    FROM loaded_ticks
    GROUP BY 1, 2
), merged AS (
    SELECT *, CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN revised IS NULL OR revised IS NOT DISTINCT FROM stored THEN 'kept'
        ELSE 'updated'
    END AS action
    FROM target FULL JOIN source USING (symbol, "timestamp")
)
SELECT symbol, "timestamp", unnest(if(action = 'kept', stored, revised)), action FROM merged
