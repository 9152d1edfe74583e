"""Find document boundaries in flat, unindexed token files and count the tokens per document.

Each file contains only token ids, with a separator id after each document. Files are split into
blocks that tasks read by byte range and search with one vectorised comparison. A prefix scan over
one summary row per block then gives each block the number of preceding documents and the end offset
of the last one, even if it ended many blocks earlier. The tokens themselves are read once and never
shuffled.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import aliased_columns
from tickloom.llm.frames import prefix_scan
from tickloom.sources.storage import materialize

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 16
_BLOCK_SCAN_SCHEMA = "path string, block long, file_tokens long, separators array<long>"


def list_token_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of a folder's files without reading them."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter=pattern).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator_id: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``doc_index``, ``start``, ``n_tokens`` and ``terminated`` per document.

    ``files`` has a ``path`` that pyarrow can open on every executor, and a ``length`` in bytes; its
    other columns are ignored. ``dtype`` is the NumPy type of a token id. ``start`` is the
    document's token offset within its file, and ``n_tokens`` excludes the separator.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document that is not ``terminated``, and trailing bytes of an incomplete id are ignored. Empty
    files and files with a null path or length produce no rows. Duplicate paths are read once.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    file_sizes = files.groupBy("path").agg(
        *aliased_columns(file_tokens=f"max(length) div {bytes_per_token}")
    )
    blocks = materialize(
        file_sizes.filter("path IS NOT NULL AND file_tokens > 0").withColumn(
            "block",
            F.expr(f"explode(sequence(0L, (file_tokens - 1) div {block_tokens}))"),
        ),
        "token-blocks",
    )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                ids = _read_token_ids(
                    block["path"], start, block_tokens, block["file_tokens"], dtype
                )
                positions = start + np.flatnonzero(ids == separator_id)
                if start + len(ids) == block["file_tokens"] and ids[-1] != separator_id:
                    positions = np.append(positions, block["file_tokens"])
                separators = pa.ListArray.from_arrays([0, len(positions)], positions)
                yield batch[row_index : row_index + 1].append_column(
                    "separators", separators
                )

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = blocks.repartition(
        max(parallelism, blocks.count() // _BLOCKS_PER_TASK), "path", "block"
    )
    scanned = repartitioned.select("path", "block", "file_tokens").mapInArrow(
        find_separators, _BLOCK_SCAN_SCHEMA
    )
    scanned = materialize(scanned.filter("size(separators) > 0"), "separators")
    summaries = scanned.select(
        "path",
        "block",
        *aliased_columns(docs="size(separators)", end="element_at(separators, -1)"),
    )
    block_offsets = prefix_scan(
        summaries, "path", "block", sums=["docs"], maxima=["end"]
    )
    documents_expr = (
        "transform(separators, (stop, i) -> struct(docs_before + i AS doc_index, "
        "coalesce(get(separators, i - 1), end_before, -1) + 1 AS start, stop AS stop))"
    )
    return (
        scanned.join(block_offsets, ["path", "block"])
        .selectExpr("path", "file_tokens", f"inline({documents_expr})")
        .select(
            "path",
            "doc_index",
            "start",
            *aliased_columns(n_tokens="stop - start", terminated="stop < file_tokens"),
        )
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a pyarrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _read_token_ids(
    path: str, start: int, count: int, file_tokens: int, dtype: str
) -> np.ndarray:
    bytes_per_token = np.dtype(dtype).itemsize
    count = min(count, file_tokens - start)
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        return np.frombuffer(
            file.read_at(count * bytes_per_token, start * bytes_per_token), dtype, count
        )
