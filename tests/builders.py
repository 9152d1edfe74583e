"""Builders for small test inputs. All symbols, prices and corrupted messages are synthetic."""

import struct
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.clock import EPOCH
from tickloom.operators.staging import stage_ticks
from tickloom.plans.dataset import TABLES
from tickloom.schemas import TICKS, TOPIC_NAME
from tickloom.sources.files import stream_files

NAN, INFINITY = float("nan"), float("inf")


def utc_timestamp(time: str | datetime | None) -> datetime | None:
    """Parse ``10:30``, ``01-09 10:30`` or a full date as UTC. The date defaults to 2024-01-10."""
    if not isinstance(time, str):
        return time
    prefix = {0: "2024-01-10 ", 1: "2024-", 2: ""}[time.count("-")]
    return datetime.fromisoformat(prefix + time).replace(tzinfo=timezone.utc)


def epoch_millis(time: str | datetime) -> int:
    """Convert a time to epoch milliseconds, rounding down."""
    return (utc_timestamp(time) - EPOCH) // timedelta(milliseconds=1)


def make_tick(number: int, symbol, time, price, stored=None, **fields) -> dict:
    """Build a row of the tick table."""
    timestamps = {
        "timestamp": utc_timestamp(time),
        "processed_at": utc_timestamp(stored),
    }
    return {"id": number, "symbol": symbol, "price": price, **timestamps, **fields}


def make_message(
    offset: int, value: bytes | None, partition: int = 0, sent="10:00", key=None
) -> dict:
    """Build a Kafka message row for the tick topic."""
    position = {"topic": TOPIC_NAME, "partition": partition, "offset": offset}
    return {"key": key, "value": value, "timestamp": utc_timestamp(sent), **position}


def encode_varint(number: int) -> bytes:
    """Encode an Avro long (zigzag varint) byte by byte, independently of the library."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])


def _encode_string(text: str) -> bytes:
    return encode_varint(len(text.encode())) + text.encode()


def _double(number: float) -> bytes:
    return struct.pack("<d", number)


def make_payload(
    symbol="AAA", time="10:00", price=100.0, schema_id=1, **fields
) -> bytes:
    """Encode a tick as a framed Avro payload. ``time`` may also be raw epoch milliseconds."""
    parts = [
        b"\x00" + schema_id.to_bytes(4, "big"),
        _encode_string(symbol),
        encode_varint(time if isinstance(time, int) else epoch_millis(time)),
        _double(price),
        encode_varint(fields.get("volume", 1)),
        _double(fields.get("change", 0.0)),
        _double(fields.get("change_percent", 0.0)),
    ]
    optional_fields = [] if schema_id == 3 else ["open", "high", "low", "prev_close"]
    encoders = dict.fromkeys(optional_fields, _double)
    if schema_id == 2:
        encoders["venue"] = _encode_string
    for name, encode in encoders.items():
        parts.append(
            b"\x00" if fields.get(name) is None else b"\x02" + encode(fields[name])
        )
    return b"".join(parts)


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TICKS
) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def staged(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a staged DataFrame from tick table rows."""
    return stage_ticks(make_dataframe(spark, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples of several, with timestamps in UTC."""
    table = df.selectExpr(*columns).orderBy(*range(1, len(columns) + 1)).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def write_dataset(directory: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), directory / f"{name}.parquet"
        )
    return str(directory)


class FileStreamInput:
    """A streaming source directory that is read one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def add(self, *rows: dict) -> None:
        """Write the rows to a new file, adding one micro-batch."""
        pq.write_table(
            arrow_table(rows, self.schema), self.folder / f"{uuid4().hex}.parquet"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        return stream_files(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between a batch's write and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
