"""Split tokenised documents into sequences whose lengths are powers of two.

A document of 5,000 tokens becomes pieces of 2048, 2048, 512, 256, 128 and 8: as many full-length
sequences as fit, then one piece per set bit of the remainder. Pieces are bucketed by length, and a
trainer samples each batch from one bucket. Each piece is its own sequence, so there is no padding
and no sequence crosses a document boundary (Pouransari et al., "Dataset Decomposition", 2024).

The tokens are written once, partitioned by length, and never shuffled. Sequence ids are derived
from the written table, so they stay stable if an executor is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import lengths_to_offsets, pack, iter_slices
from tickloom.llm.frames import broadcast_if_small, prefix_scan
from tickloom.llm.tokenizer import load_shared_encoder
from tickloom.sources.storage import materialize, generate_temp_path, write_parquet

_PIECES_SCHEMA = (
    "start long, doc_tokens long, token_ids binary, task long, place long, length long"
)


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    max_length: int = 2048,
    text: str = "text",
    doc_id: str = "doc_id",
    tokenizer: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Tokenise documents, split them into power-of-two pieces and return one row per piece.

    Buckets are written to ``target``, which must be a new directory and defaults to a temp path.

    The output columns are ``doc_id``, ``start`` (the piece's token offset in the document),
    ``length``, ``doc_tokens``, ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset``
    (within the sequence, so always 0). Sequence ids are contiguous from 0, ordered by ascending
    length and then by input partition and row order. Other input columns are dropped.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1.
    Rows with a null or duplicate id are packed like any others.
    """
    if max_length < 1 or max_length & max_length - 1:
        raise ValueError("max_length must be a power of two")
    spark = docs.sparkSession
    encoder = load_shared_encoder(spark, tokenizer)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = dict.fromkeys(
            (1 << bit for bit in range(max_length.bit_length())), 0
        )
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            token_ids, offsets = encoder.get().encode(rows["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            doc_indices, lengths = split_power_of_two(doc_tokens, max_length)
            piece_offsets = lengths_to_offsets(lengths)
            positions = np.empty(len(lengths), np.int64)
            for length in bucket_counts:
                piece_indices = np.flatnonzero(lengths == length)
                positions[piece_indices] = bucket_counts[length] + np.arange(
                    len(piece_indices)
                )
                bucket_counts[length] += len(piece_indices)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": pack(
                        token_ids.astype("<u4", copy=False), piece_offsets
                    ),
                    "task": np.full(len(lengths), TaskContext.get().partitionId()),
                    "place": positions,
                    "length": lengths,
                }
            )

    texts_df = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    pieces_df = texts_df.mapInArrow(
        split_documents, f"doc_id {texts_df.dtypes[0][1]}, {_PIECES_SCHEMA}"
    )
    target = target or generate_temp_path(spark, "length-buckets")
    write_parquet(pieces_df, target, partitionBy="length")
    return _assign_sequence_ids(spark.read.schema(pieces_df.schema).parquet(target))


def split_power_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, longest first within each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // powers
    piece_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(powers, len(doc_lengths)), piece_counts.ravel()
    )


def _assign_sequence_ids(pieces_df: DataFrame) -> DataFrame:
    """Assign contiguous sequence ids using a prefix sum of the piece counts per bucket and task."""
    counts_df = materialize(
        pieces_df.groupBy("length", "task").count(), "bucket-counts"
    )
    bucket_start = sum(
        (F.col("length") > length).cast("long") * bucket_size
        for length, bucket_size in counts_df.groupBy("length").sum("count").collect()
    )
    offsets_df = prefix_scan(counts_df, "length", "task", sums=["count"]).select(
        "length", "task", (F.col("count_before") + bucket_start).alias("first")
    )
    offsets_df = broadcast_if_small(
        materialize(offsets_df, "bucket-offsets"), row_bytes=24
    )
    return pieces_df.join(offsets_df, ["length", "task"]).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        "first + place AS sequence_id",
        "0L AS offset",
    )
