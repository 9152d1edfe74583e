"""Tick serialization. A message value is a zero magic byte, a four-byte schema id and an Avro record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.avro import decode_record, encode_record
from tickloom.functions.columns import extend, first_match
from tickloom.schemas import (
    CURRENT_SCHEMA_ID,
    CURRENT_SCHEMAS,
    DEAD_LETTERS,
    LOADED_TICKS,
    MAX_SYMBOL_LENGTH,
    WIRE_SCHEMAS,
)

_WIRE_TICK_SCHEMA = WIRE_SCHEMAS[CURRENT_SCHEMA_ID]
_HEADER_BYTES = 5

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999

SCHEMA_ID_EXPR = (
    f"if(length(value) >= {_HEADER_BYTES} AND substring(value, 1, 1) = X'00',"
    " bigint(conv(hex(substring(value, 2, 4)), 16, 10)), NULL)"
)

# Reject reasons for messages, in order of precedence.
MESSAGE_REJECT_RULES = {
    "empty": "coalesce(length(value), 0) = 0",
    "bad_header": "schema_id IS NULL",
    "unknown_schema": "NOT is_known",
    "bad_body": "record IS NULL",
    "bad_timestamp": f"record.timestamp NOT BETWEEN {_FIRST_MILLIS} AND {_LAST_MILLIS}",
    "long_symbol": f"char_length(record.symbol) > {MAX_SYMBOL_LENGTH}",
}

# Reject reasons for wire ticks that can't be encoded because a required field is null.
WIRE_REJECT_RULES = {
    f"missing_{f.name}": f"{f.name} IS NULL"
    for f in _WIRE_TICK_SCHEMA
    if not f.nullable
}


def _add_missing_fields(ticks: DataFrame) -> DataFrame:
    missing_fields = [
        field for field in _WIRE_TICK_SCHEMA if field.name not in ticks.columns
    ]
    return ticks.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def validate_wire_ticks(ticks: DataFrame) -> DataFrame:
    """Cast fields to the wire schema and set ``reject_reason`` where a required field is null."""
    types = {field.name: field.dataType.typeName() for field in _WIRE_TICK_SCHEMA}
    cast_exprs = {
        name: f"try_cast({name} AS {type_name})" for name, type_name in types.items()
    }
    typed_ticks = extend(_add_missing_fields(ticks), **cast_exprs)
    return extend(typed_ticks, reject_reason=first_match(**WIRE_REJECT_RULES))


def stored_to_wire(ticks: DataFrame) -> DataFrame:
    """Map stored ticks to the wire schema and validate required fields, with no other changes."""
    return validate_wire_ticks(
        extend(ticks, timestamp="unix_millis(timestamp)", open="open_price")
    )


def encode_ticks(
    wire_ticks: DataFrame, schema_id: int = CURRENT_SCHEMA_ID
) -> DataFrame:
    """Encode valid wire ticks as ``key`` and ``value``, passing through ``headers`` if present."""
    header = b"\x00" + schema_id.to_bytes(4, "big")
    return wire_ticks.select(
        F.expr("binary(symbol) AS key"),
        F.concat(F.lit(header), encode_record(WIRE_SCHEMAS[schema_id])).alias("value"),
        *{"headers"}.intersection(wire_ticks.columns),
    )


def decode_messages(
    messages: DataFrame, schemas: Mapping[int, StructType] = CURRENT_SCHEMAS
) -> DataFrame:
    """Decode each message, adding ``schema_id`` and either the record fields or a ``reject_reason``.

    The broker's ``timestamp`` is renamed to ``sent_at`` to avoid colliding with the record's.
    """
    with_schema_id = extend(
        messages.withColumnRenamed("timestamp", "sent_at"), schema_id=SCHEMA_ID_EXPR
    )
    is_known = f"schema_id IN ({', '.join(map(str, schemas))})"
    body = F.expr(f"if({is_known}, substring(value, {_HEADER_BYTES + 1}), NULL)")
    parsed = with_schema_id.withColumns(
        {
            "is_known": F.expr(is_known),
            "record": decode_record(F.col("schema_id"), body, schemas),
        }
    )
    validated = extend(parsed, reject_reason=first_match(**MESSAGE_REJECT_RULES))
    decoded = extend(validated, record="if(reject_reason IS NULL, record, NULL)")
    return decoded.selectExpr("*", "record.*").drop("is_known", "record")


def as_tick_rows(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Project decoded messages onto the tick table schema.

    Fields missing from a message's schema are null, and ``id`` is null until the row is stored.
    """
    return extend(
        _add_missing_fields(decoded),
        id="bigint(NULL)",
        timestamp="timestamp_millis(timestamp)",
        open_price="open",
        processed_at="current_timestamp()",
    ).selectExpr(*LOADED_TICKS.names, *extra_cols)


def accepted_ticks(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the accepted messages as tick table rows."""
    return as_tick_rows(decoded.filter("reject_reason IS NULL"), *extra_cols)


def published_ticks(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and return the accepted ticks with their ``sent_at`` timestamps."""
    return accepted_ticks(decode_messages(messages), "sent_at")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw bytes, topic position and reject reason."""
    return decoded.filter("reject_reason IS NOT NULL").selectExpr(*DEAD_LETTERS.names)
