"""Batch and streaming Parquet readers for flat, nested and partitioned layouts."""

import re
from collections import defaultdict
from hashlib import sha256
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import LOADED_TICKS
from tickloom.sources.storage import Folder
from tickloom.sources.tables import DATE_PARTITION_COLUMN, VersionedTable

# Maximum input bytes per micro-batch. Applies only when no file count limit is given.
BATCH_BYTES_SETTING = "spark.tickloom.batchBytes"
BATCH_BYTES_PER_CORE = 32 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit. The default scales with cluster size, not table size."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def read_files(
    spark: SparkSession, path: str, schema: StructType, with_day: bool = False
) -> DataFrame:
    """Read a Parquet file, or all files under a directory, using ``schema``.

    ``with_day`` also keeps the ``trade_date`` partition column, if present, for partition pruning.
    """
    partition_columns = Folder(spark, path).partition_columns()
    if with_day and DATE_PARTITION_COLUMN in partition_columns:
        schema = StructType(list(schema)).add(DATE_PARTITION_COLUMN, "date")
    # Recursive lookup finds files in any subdirectory, but disables partition discovery.
    recursive = set(partition_columns).isdisjoint(schema.names)
    df = spark.read.schema(schema).parquet(str(path), recursiveFileLookup=recursive)
    return df if recursive else df.select(schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_files`, but stream existing and new files in bounded micro-batches.

    A partitioned directory must contain at least one partition before the stream starts.
    """
    directory = Folder(spark, path)
    recursive = set(directory.partition_columns()).isdisjoint(schema.names)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", recursive)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    if directory.is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, file_name = split(directory.uri())
        return reader.parquet(f"{parent}/{{{file_name}}}")
    return reader.parquet(directory.path).select(schema.names)


def read_ticks(
    spark: SparkSession, path: str, schema: StructType = LOADED_TICKS
) -> DataFrame:
    """Read a tick table stored as plain files, loader batches or a compacted table."""
    table = VersionedTable(spark, path)
    return (
        table.read()
        if table.exists()
        else read_files(spark, path, schema, with_day=True)
    )


def get_partition_versions(df: DataFrame) -> dict[str, str] | None:
    """Return a hash of each date partition's file paths, which changes whenever rows are added.

    ``df`` must be an untransformed read of a full table. Return ``None`` unless partitioned by date.
    """
    files_by_day = defaultdict(list)
    for path in sorted(df.inputFiles()):
        day_match = re.search(f"/{DATE_PARTITION_COLUMN}=([^/]+)/", path)
        files_by_day[day_match and day_match[1]].append(path)
    if None in files_by_day or not files_by_day:
        return None
    return {
        day: sha256(repr(paths).encode()).hexdigest()[:16]
        for day, paths in files_by_day.items()
    }
