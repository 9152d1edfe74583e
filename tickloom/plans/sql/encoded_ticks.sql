-- The key and value of whichever ticks go by the name wire_ticks, put together as hex digits.
WITH pieces AS (
    SELECT *,
        list_transform(
            list_transform(
                [strlen(symbol), "timestamp", volume]::HUGEINT[],
                lambda number: if(number >= 0, 2 * number, -2 * number - 1)
            ),
            lambda zigzag: array_to_string([
                printf('%02X', (((zigzag >> bits) & 127) + if(zigzag >> bits > 127, 128, 0))::INT)
                FOR bits IN range(0, 70, 7) IF bits = 0 OR zigzag >> bits > 0
            ], '')
        ) AS longs,
        list_transform(
            [price, change, change_percent, open, high, low, prev_close],
            lambda x: CASE WHEN isnan(x) THEN '000000000000F87F' WHEN x IS NOT NULL THEN
                array_to_string(list_reverse(regexp_extract_all(hex(x::BIT::BLOB), '..')), '') END
        ) AS doubles
    FROM wire_ticks
)
SELECT *,
    encode(symbol) AS key,
    unhex(
        '0000000001' || longs[1] || hex(encode(symbol)) || longs[2] || doubles[1] || longs[3]
        || doubles[2] || doubles[3]
        || array_to_string([coalesce('02' || digits, '00') FOR digits IN doubles[4:]], '')
    ) AS value
FROM pieces
