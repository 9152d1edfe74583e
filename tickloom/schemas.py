"""Explicit schemas for tables and wire records. The library never uses schema inference."""

import json

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_BYTES = BinaryType()
_TIME = TimestampType()
_LONG, _DOUBLE = LongType(), DoubleType()


def _optional_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


def _required_fields(**field_types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in field_types.items()
    ]


TOPIC_NAME = "stock-prices"
LOADER_GROUP = "stock-price-processor"
MAX_SYMBOL_LENGTH = 10

_WIRE_REQUIRED = _required_fields(
    symbol=_TEXT,
    timestamp=_LONG,
    price=_DOUBLE,
    volume=_LONG,
    change=_DOUBLE,
    change_percent=_DOUBLE,
)
_WIRE_OPTIONAL = _optional_fields(
    open=_DOUBLE, high=_DOUBLE, low=_DOUBLE, prev_close=_DOUBLE
)

# Record schemas by schema ID. A nullable field is an Avro union with null as its first branch.
WIRE_SCHEMAS = {
    1: StructType(_WIRE_REQUIRED + _WIRE_OPTIONAL),
    2: StructType(_WIRE_REQUIRED + _WIRE_OPTIONAL + _optional_fields(venue=_TEXT)),
    3: StructType(_WIRE_REQUIRED),
}
CURRENT_SCHEMA_ID = 1
CURRENT_SCHEMAS = {CURRENT_SCHEMA_ID: WIRE_SCHEMAS[CURRENT_SCHEMA_ID]}

_MEASURE_FIELDS = _optional_fields(
    price=_DOUBLE,
    volume=_LONG,
    change=_DOUBLE,
    change_percent=_DOUBLE,
    open_price=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    prev_close=_DOUBLE,
)
MEASURE_COLUMNS = tuple(field.name for field in _MEASURE_FIELDS)

_POSITION_FIELDS = _optional_fields(partition=_LONG, offset=_LONG)

TICKS = StructType(
    _optional_fields(id=_LONG, symbol=_TEXT, timestamp=_TIME)
    + _MEASURE_FIELDS
    + _optional_fields(processed_at=_TIME)
)

# Ticks written by the loader also include the partition and offset of the source message.
LOADED_TICKS = StructType(TICKS.fields + _POSITION_FIELDS)

# Matches the columns of Spark's Kafka source, so file and Kafka sources are interchangeable.
MESSAGES = StructType(
    _optional_fields(key=_BYTES, value=_BYTES, topic=_TEXT)
    + _POSITION_FIELDS
    + _optional_fields(
        timestamp=_TIME,
        headers=ArrayType(StructType(_optional_fields(key=_TEXT, value=_BYTES))),
    )
)

DEAD_LETTERS = StructType(
    _optional_fields(topic=_TEXT)
    + _POSITION_FIELDS
    + _optional_fields(sent_at=_TIME, key=_BYTES, value=_BYTES, reject_reason=_TEXT)
)

# The result of redriving a dead letter: either the decoded tick or a reject reason.
REDRIVEN = StructType(
    LOADED_TICKS.fields
    + _optional_fields(schema_id=_LONG, reject_reason=_TEXT, venue=_TEXT)
)

QUOTES = StructType(
    _optional_fields(symbol=_TEXT, quoted_at=_TIME, price=_DOUBLE, volume=_LONG)
    + _optional_fields(open=_DOUBLE, high=_DOUBLE, low=_DOUBLE)
)

SYMBOLS = StructType(_optional_fields(symbol=_TEXT, prev_close=_DOUBLE))

COMMITS = StructType(
    _optional_fields(
        consumer_group=_TEXT, partition=_LONG, next_offset=_LONG, committed_at=_TIME
    )
)


def parse_wire_schema(avro_json: str) -> StructType:
    """Parse a flat Avro record schema, as returned by a schema registry, into a Spark schema."""
    spark_types = {"string": _TEXT, "long": _LONG, "double": _DOUBLE}
    fields = []
    for field in json.loads(avro_json)["fields"]:
        avro_type = field["type"]
        nullable = (
            isinstance(avro_type, list)
            and len(avro_type) == 2
            and avro_type[0] == "null"
        )
        avro_type = avro_type[1] if nullable else avro_type
        type_name = str(avro_type["type"] if isinstance(avro_type, dict) else avro_type)
        if type_name not in spark_types:
            raise ValueError(
                f"field {field['name']!r} has the unsupported type {field['type']}"
            )
        fields.append(StructField(field["name"], spark_types[type_name], nullable))
    return StructType(fields)
