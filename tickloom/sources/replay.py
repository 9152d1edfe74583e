"""Replay a stored table as a stream to backfill a streaming job or test it on historical data."""

import re
from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.sources.files import batch_bytes, read_files, stream_files
from tickloom.sources.storage import Folder, generate_temp_path, write_parquet

NUM_BATCHES = 3

# Target one file per core in each batch, within these row limits.
_MIN_ROWS_PER_FILE = 20_000
_MAX_ROWS_PER_FILE = 2_000_000


class BatchedSource(NamedTuple):
    """A source path and its file count per micro-batch; ``None`` limits batches by size instead."""

    path: str
    files_per_batch: int | None


def prepare_batched_source(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = NUM_BATCHES
) -> BatchedSource:
    """Prepare a table for streaming in about ``num_batches`` batches, in no particular order.

    Each batch needs at least one file, so a table with too few is first copied into more files. If
    the table is too large for ``num_batches``, the batch size limit determines the batch count,
    unless a single batch is requested.
    """
    df = read_files(spark, path, schema)
    if len(df.inputFiles()) < num_batches:
        path = generate_temp_path(spark, "replay")
        _write_for_batches(df, path, num_batches)
        df = read_files(spark, path, schema)
    if num_batches > 1 and Folder(spark, path).size() > num_batches * batch_bytes(
        spark
    ):
        return BatchedSource(path, None)
    return BatchedSource(
        path, _compute_files_per_batch(len(df.inputFiles()), num_batches)
    )


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream the table at ``path`` in about ``num_batches`` micro-batches."""
    source = prepare_batched_source(spark, path, schema, num_batches)
    return stream_files(spark, source.path, schema, source.files_per_batch)


def replay_in_order(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Replay ``df`` in ordered batches through a query that processes available data and stops.

    The file source orders files by modification time, which does not reflect row order. Files are
    therefore released one batch at a time, and ``start_query`` resumes from the checkpoint after each.
    """
    spark = df.sparkSession
    replay_dir = Folder(spark, generate_temp_path(spark, "replay"))
    _write_for_batches(df.orderBy(*order_by), replay_dir / "held", num_batches)
    Folder(spark, replay_dir / "released").create()
    stream = stream_files(spark, replay_dir / "released", df.schema)

    files = sorted(replay_dir.names("held/part-*"), key=_parse_part_file_order)
    files_per_batch = _compute_files_per_batch(len(files), num_batches)
    for batch_start in range(0, len(files), files_per_batch):
        for name in files[batch_start : batch_start + files_per_batch]:
            replay_dir.rename(f"held/{name}", f"released/{name}")
        start_query(stream).awaitTermination()


def _write_for_batches(df: DataFrame, path: str, num_batches: int) -> None:
    rows_per_batch = ceil(df.count() / num_batches)
    rows_per_core = rows_per_batch // df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(
        rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
    write_parquet(df, path, maxRecordsPerFile=rows_per_file)


def _compute_files_per_batch(num_files: int, num_batches: int) -> int:
    batch_size = ceil(num_files / num_batches)
    has_empty_batch = batch_size * (num_batches - 1) >= num_files
    return max(1, batch_size - 1 if has_empty_batch else batch_size)


def _parse_part_file_order(name: str) -> tuple[int, int]:
    """Parse the task ID and file counter from a name like ``part-00002-<job>-c001.snappy.parquet``."""
    task_id, file_counter = re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()
    return int(task_id), int(file_counter)
