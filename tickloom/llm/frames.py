"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import MAX_SLICE_BYTES, lengths_to_offsets, iter_slices
from tickloom.sources.storage import Folder, generate_temp_path, generate_unique_name

SMALL_SIDE_BYTES = 16 << 20
SCAN_FAN_IN = 4096

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

T = TypeVar("T")


class PerWorker(Generic[T]):
    """An object lazily initialized once per Python worker from broadcast arguments."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *parts):
        limit_arrow_batch_size(spark)
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"parts": parts})

    def get(self) -> T:
        """Return this worker's instance, building it on first use. Call this inside a task."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already configures a size.

    Batches default to 64 MB, and several copies of each are held off-heap. The setting is not
    restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def broadcast_file(
    spark: SparkSession, chunks: Iterable[bytes]
) -> Callable[[], np.ndarray]:
    """Broadcast bytes as a file and return a function that memory-maps it inside a task.

    All Python workers on an executor share one copy. A broadcast variable would be loaded by each
    worker and held in memory twice on the driver.
    """
    directory = Folder(spark, generate_temp_path(spark, "broadcast"))
    filename = f"bytes-{generate_unique_name()}"
    # Append a padding byte because an empty file cannot be memory-mapped.
    directory.write_bytes(filename, chain(chunks, [bytes(1)]))
    uri = f"{directory.uri()}/{filename}"
    # A shared directory with no remote scheme is mounted on every executor, so no copy is needed.
    local_path = uri.removeprefix("file:") if uri.startswith("file:") else None
    if not local_path:
        spark.sparkContext.addFile(uri)
    return lambda: np.asarray(
        np.memmap(local_path or SparkFiles.get(filename), mode="r")
    )[:-1]


def broadcast_arrays(
    spark: SparkSession, *arrays: np.ndarray
) -> Callable[[], list[np.ndarray]]:
    """Broadcast flat numeric arrays with :func:`broadcast_file` and return a loader for them."""
    # Align each array to an 8-byte boundary; NumPy would copy an unaligned array.
    offsets = lengths_to_offsets(
        [array.nbytes + -array.nbytes % 8 for array in arrays]
    ).tolist()
    layout = [
        (array.dtype, len(array), offset) for array, offset in zip(arrays, offsets)
    ]

    def iter_chunks() -> Iterator[bytes]:
        for array in arrays:
            for chunk in np.array_split(
                array, num_parts(array.nbytes, MAX_SLICE_BYTES)
            ):
                yield chunk.tobytes()
            yield bytes(-array.nbytes % 8)

    load_buffer = broadcast_file(spark, iter_chunks())

    def load_arrays() -> list[np.ndarray]:
        data = load_buffer()
        return [np.frombuffer(data, *array_spec) for array_spec in layout]

    return load_arrays


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{generate_unique_name()}"


def text_udf(func: Callable[..., pa.Array], return_type: str, **limits):
    """Create an Arrow UDF that calls ``func`` on bounded slices, sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = list(iter_slices(columns[0], **limits)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    limit_arrow_batch_size(SparkSession.active())
    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def text_bytes(df: DataFrame, text_col: str) -> int:
    """Return the total size of a text column in bytes."""
    return df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def num_parts(size: int, part_size: int) -> int:
    """Return the number of parts of ``part_size`` needed to hold ``size``, at least one."""
    return max(1, -(-size // part_size))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``SMALL_SIDE_BYTES``. Otherwise a join shuffles it."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= SMALL_SIDE_BYTES else df


def prefix_scan(
    df: DataFrame,
    key_col: str,
    position_col: str,
    sums: list[str],
    maxima: list[str] | None = None,
) -> DataFrame:
    """Add ``<column>_before``: the running sum or maximum per key, excluding the current row.

    With no preceding rows, the sum is 0 and the maximum is null. The scan has two levels, so each
    window partition holds at most ``SCAN_FAN_IN`` rows of a key, or one row per block of that size.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima or []}

    def preceding_window(*keys: str, order: str):
        return (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    df = df.withColumn("stretch", F.expr(f"{position_col} div {SCAN_FAN_IN}"))
    block_totals = df.groupBy(key_col, "stretch").agg(
        *(agg(name).alias(name) for name, agg in agg_funcs.items())
    )
    block_window = preceding_window(key_col, order="stretch")
    row_window = preceding_window(key_col, "stretch", order=position_col)
    block_prefixes = block_totals.select(
        key_col,
        "stretch",
        *(
            agg(name).over(block_window).alias(f"{name}_before")
            for name, agg in agg_funcs.items()
        ),
    )
    prefix_cols = {
        f"{name}_before": (
            F.zeroifnull(f"{name}_before") + F.zeroifnull(agg(name).over(row_window))
            if name in sums
            else F.greatest(f"{name}_before", agg(name).over(row_window))
        )
        for name, agg in agg_funcs.items()
    }
    return (
        df.join(block_prefixes, [key_col, "stretch"])
        .withColumns(prefix_cols)
        .drop("stretch")
    )
