-- The stored ticks that have every required wire field, under their wire names.
SELECT
    * EXCLUDE ("timestamp"), open_price AS open,
    (epoch_us(t."timestamp") - (epoch_us(t."timestamp") % 1000 + 1000) % 1000) // 1000
        AS "timestamp"
FROM stock_prices t
WHERE symbol IS NOT NULL AND t."timestamp" IS NOT NULL AND price IS NOT NULL
    AND volume IS NOT NULL AND change IS NOT NULL AND change_percent IS NOT NULL
