-- Messages of all three wire schemas, taken apart by regular expressions over their hex digits.
-- uses: sent_messages
WITH framed AS (
    SELECT *,
        if(octet_length(value) >= 5 AND hex(value)[:2] = '00',
            ('0x' || hex(value)[3:10])::BIGINT, NULL) AS schema_id,
        regexp_extract(hex(value)[11:], '^(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])')
            AS symbol_size,
        hex(value)[11 + length(symbol_size):] AS after_size
    FROM sent_messages
), sized AS (
    -- A zigzag length is twice the byte count, which is also the number of hex digits.
    SELECT *, list_sum(list_transform(
        regexp_extract_all(symbol_size, '..'),
        lambda byte, place: (('0x' || byte)::INTEGER & 127)::HUGEINT << (7 * place - 7)
    )) AS symbol_digits
    FROM framed
), split AS MATERIALIZED (
    SELECT *,
        if(symbol_digits % 2 = 0 AND symbol_digits <= length(after_size), symbol_digits, NULL)
            ::BIGINT AS symbol_end,
        try(decode(unhex(left(after_size, symbol_end)))) AS symbol,
        regexp_extract(
            substr(after_size, symbol_end + 1),
            ('^<long><double><long><double><double>'
                || '(' || repeat('(?:<null>|<some><double>)', 4) || ')?(<null>|<some><long>)?(.*)')
                .replace('<long>', '((?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])')
                .replace('<double>', '(.{16})')
                .replace('<null>', '(?:80){0,9}00')
                .replace('<some>', '(?:02|82(?:80){0,8}00)'),
            ['millis', 'price', 'volume', 'change', 'change_percent', 'optionals',
                'open', 'high', 'low', 'prev_close', 'venue_field', 'venue_size', 'rest']
        ) AS part
    FROM sized
), typed AS MATERIALIZED (
    SELECT *,
        list_transform(
            list_transform(
                [part.millis, part.volume, if(schema_id = 2, part.venue_size, '')],
                lambda digits: list_sum(list_transform(
                    regexp_extract_all(digits, '..'),
                    lambda byte, place: (('0x' || byte)::INTEGER & 127)::HUGEINT << (7 * place - 7)
                ))
            ),
            lambda zigzag: if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2)::BIGINT
        ) AS longs,
        list_transform(
            [part.price, part.change, part.change_percent]
                || if(schema_id = 3, [], [part.open, part.high, part.low, part.prev_close]),
            lambda digits: unhex(nullif(
                array_to_string(list_reverse(regexp_extract_all(digits, '..')), ''), ''
            ))::BIT::DOUBLE
        ) AS doubles
    FROM split
), finished AS (
    SELECT *, try(decode(unhex(left(
        part.rest, if(longs[3] BETWEEN 0 AND length(part.rest) // 2, 2 * longs[3], NULL)
    )))) AS venue
    FROM typed
)
SELECT
    topic, "partition", "offset", sent_at, key, value, schema_id,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN schema_id IS NULL THEN 'bad_header'
        WHEN schema_id NOT IN (1, 2, 3) THEN 'unknown_schema'
        WHEN symbol IS NULL OR longs[1] IS NULL THEN 'bad_body'
        WHEN schema_id < 3 AND part.optionals = '' THEN 'bad_body'
        WHEN schema_id = 2 AND part.venue_field = '' THEN 'bad_body'
        WHEN longs[3] IS NOT NULL AND venue IS NULL THEN 'bad_body'
        WHEN longs[1] < epoch_ms(TIMESTAMP '0001-01-01') THEN 'bad_timestamp'
        WHEN longs[1] >= epoch_ms(TIMESTAMP '10000-01-01') THEN 'bad_timestamp'
        WHEN length(symbol) > 10 THEN 'long_symbol'
    END AS fault,
    if(fault IS NULL, {
        symbol: symbol, "timestamp": longs[1], price: doubles[1], volume: longs[2],
        change: doubles[2], change_percent: doubles[3], open: doubles[4], high: doubles[5],
        low: doubles[6], prev_close: doubles[7]
    }, NULL) AS tick,
    if(fault IS NULL, venue, NULL) AS venue
FROM finished
