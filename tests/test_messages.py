"""Test wire format encoding and decoding. The corrupted payloads are synthetic."""

from tests.builders import (
    NAN,
    make_dataframe,
    make_message,
    make_payload,
    make_tick,
    values,
    encode_varint,
)
from tickloom.operators import messages
from tickloom.schemas import MESSAGES, WIRE_SCHEMAS

TICK = {
    "symbol": "AAA",
    "timestamp": 1704187800120,
    "price": 101.0,
    "volume": 1000,
    "change": 1.0,
    "change_percent": 1.0,
    "open": None,
    "high": 102.0,
    "low": None,
    "prev_close": 100.0,
}

# The header for schema ID 1, followed by TICK as serialized by Apache Avro's Java library.
VALUE = bytes.fromhex(
    "0000000001 06414141 f0a891989963 0000000000405940 d00f 000000000000f03f 000000000000f03f"
    " 00 020000000000805940 00 020000000000005940"
)
HEADER, AFTER_SYMBOL = VALUE[:5], VALUE[9:]


def decode(spark, payloads, **options):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    # Coalesce to one partition so that all payloads are adjacent in the same Arrow batch.
    return messages.decode_messages(
        make_dataframe(spark, rows, MESSAGES).coalesce(1), **options
    )


def test_encoding_matches_apache_avro(spark):
    encoded = messages.encode_ticks(make_dataframe(spark, [TICK], WIRE_SCHEMAS[1]))
    assert values(encoded, "key", "value") == [(b"AAA", VALUE)]


def test_decoding_matches_apache_avro(spark):
    assert decode(spark, [VALUE]).select(*TICK).first().asDict() == TICK


def test_malformed_messages_are_rejected_without_affecting_valid_ones(spark):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (HEADER[:4], "bad_header"),
        (b"\x01" + VALUE[1:], "bad_header"),
        (make_payload(schema_id=2), "unknown_schema"),
        *((VALUE[:length], "bad_body") for length in range(5, len(VALUE))),
        (HEADER + encode_varint(-1) + AFTER_SYMBOL, "bad_body"),
        (HEADER + encode_varint(2**63 - 1) + AFTER_SYMBOL, "bad_body"),
        (HEADER + b"\x06\xed\xa0\x80" + AFTER_SYMBOL, "bad_body"),
        (HEADER + b"\x80" * 10 + b"\x00" + AFTER_SYMBOL, "bad_body"),
        (HEADER + b"\x80" * 9 + b"\x02" + AFTER_SYMBOL, "bad_body"),
        (make_payload()[:-1] + encode_varint(2) + bytes(8), "bad_body"),
        (make_payload(time=2**63 - 1), "bad_timestamp"),
        (make_payload(time=-62_135_596_800_001), "bad_timestamp"),
        (make_payload(symbol="ABCDEFGHIJ "), "long_symbol"),
        (HEADER + b"\x80" * 9 + b"\x00" + AFTER_SYMBOL, None),
        (make_payload(symbol="😀" * 10, price=NAN), None),
        (VALUE + b"trailing bytes", None),
    ]
    decoded = decode(
        spark,
        [payload for case_payload, _ in cases for payload in (VALUE, case_payload)],
    )
    rows = decoded.orderBy("offset").collect()
    assert [row.reject_reason for row in rows[1::2]] == [reason for _, reason in cases]
    assert all(row[name] == value for row in rows[::2] for name, value in TICK.items())
    assert all(row.price is None for row in rows if row.reject_reason)


def test_schemas_can_be_mixed_in_one_batch(spark):
    payloads = [
        make_payload(schema_id=1, low=1.0),
        make_payload(schema_id=2, low=2.0, venue="XÉ"),
        make_payload(schema_id=3),
        make_payload(schema_id=2, venue="XE")[:-1],
        make_payload(schema_id=2**32 - 1),
    ]
    decoded = decode(spark, payloads, schemas=WIRE_SCHEMAS)
    assert values(decoded, "offset", "schema_id", "reject_reason", "low", "venue") == [
        (0, 1, None, 1.0, None),
        (1, 2, None, 2.0, "XÉ"),
        (2, 3, None, None, None),
        (3, 2, "bad_body", None, None),
        (4, 2**32 - 1, "unknown_schema", None, None),
    ]


def test_extreme_values_round_trip(spark):
    change_fields = {"change": -0.0, "change_percent": 5e-324}
    stored_ticks = [
        make_tick(1, "", "0001-01-01 00:00", 1.7e308, volume=-(2**63), **change_fields),
        make_tick(
            2, "é\0", "9999-12-31 23:59:59.999", -1.0, volume=2**63 - 1, **change_fields
        ),
    ]
    encoded = values(
        messages.encode_ticks(
            messages.stored_to_wire(make_dataframe(spark, stored_ticks))
        ),
        "value",
    )
    assert encoded == [
        make_payload(time=row["timestamp"], **row) for row in stored_ticks
    ]
    columns = ["symbol", "timestamp", "price", "volume", "change_percent"]
    decoded = messages.accepted_ticks(decode(spark, encoded))
    assert values(decoded, *columns) == [
        tuple(row[name] for name in columns) for row in stored_ticks
    ]


def test_wire_validation_casts_types_adds_missing_columns_and_rejects_invalid_rows(
    spark,
):
    raw_df = spark.createDataFrame(
        [
            ("A", 1, "1.5", 2, 0, 0),
            ("B", 1, "not a number", 2, 0, 0),
            (None, 1, "1", None, 0, 0),
        ],
        "symbol string, timestamp int, price string, volume int, change int, change_percent int",
    )
    assert values(
        messages.validate_wire_ticks(raw_df), "symbol", "price", "high", "reject_reason"
    ) == [
        (None, 1.0, None, "missing_symbol"),
        ("A", 1.5, None, None),
        ("B", None, None, "missing_price"),
    ]
