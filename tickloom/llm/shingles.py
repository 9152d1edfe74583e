"""Word shingle sets, and a lossless filter for pruning sets that are dissimilar to all others.

Shingles and whole sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    pack,
    pack_by_key,
    run_starts,
    hash_to_bucket,
    iter_slices,
    struct_array,
    unpack,
)
from tickloom.llm.frames import num_parts, text_udf
from tickloom.llm.words import WHITESPACE_TABLE, Words, extend_ngram_hashes

BUCKET_SHINGLES = 1 << 20

# Replaces the text's position if a shingle occurs in several texts. No slice has this many texts.
_SHARED_SENTINEL = 0xFFFF
_BUCKET_SCHEMA = "bucket long, keys binary, places binary, slice long, nodes binary"
_UNIQUE_POSITIONS_SCHEMA = "slice long, places binary, nodes binary"


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words.split(texts, WHITESPACE_TABLE)
    ngram_hashes = word_hashes = words.hashes()
    for size in range(2, shingle_size + 1):
        ngram_hashes = extend_ngram_hashes(
            ngram_hashes, word_hashes, words.word_offsets, size
        )
    stops = words.word_offsets[1:]
    starts = stops - np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(ngram_hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def summarize_shingles(text: Column | str, shingle_size: int) -> Column:
    """Return a struct with the hash (``node``) and size (``n_shingles``) of the shingle set."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, shingle_size)
        return struct_array(
            node=_hash_shingle_sets(sets), n_shingles=_shingle_set_sizes(sets)
        )

    return text_udf(summarize_batch, "node long, n_shingles long")(text)


def hash_shingles(text: Column | str, shingle_size: int) -> Column:
    """Return the text's shingle set as an array of hashes."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, shingle_size)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(_shingle_set_sizes(sets)).astype(np.int32), values
        )

    return text_udf(hash_batch, "array<long>")(text)


def count_unique_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Count the shingles of each ``node`` that occur in no other text, as column ``private``.

    Nodes without unique shingles are omitted. ``texts`` has one column and ``total_shingles``
    shingles. Each slice of texts deduplicates its shingles before hash-partitioning them into
    buckets, which avoids hot keys. A shingle takes six bytes in the shuffle: its truncated hash and
    its text's position in the slice. The positions of unique shingles are then grouped by slice and
    looked up in the slice's node list.

    The count is a lower bound. A hash collision only makes a shingle look shared. A slice's id is
    the hash of its nodes, so if a retried task slices its input differently, results can be lost
    but not misattributed.
    """
    num_buckets = num_parts(total_shingles, BUCKET_SHINGLES)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch[0]):
                yield _bucket_shingles(
                    build_shingle_sets(batch[0][text_slice], shingle_size), num_buckets
                )

    bucketed = texts.mapInArrow(assign_buckets, _BUCKET_SCHEMA)
    unique_positions = bucketed.groupBy("bucket").applyInArrow(
        _find_unique_positions, _UNIQUE_POSITIONS_SCHEMA
    )
    counts = unique_positions.groupBy("slice").applyInArrow(
        _count_unique_in_slice, "node long, private long"
    )
    return counts.groupBy("node").agg(F.max("private").alias("private"))


def _shingle_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets], np.int64)


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(shingles) for shingles in sets], np.uint64).view(
        np.int64
    )


def _deduplicate_keys(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sorted indexes of one entry per key.

    ``positions`` is modified in place to mark duplicate keys as shared.
    """
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    positions[order[starts[np.diff(starts, append=len(keys)) > 1]]] = _SHARED_SENTINEL
    keep_mask = np.zeros(len(keys), bool)
    keep_mask[order[starts]] = True
    return np.flatnonzero(keep_mask)


def _bucket_shingles(sets: list[np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Return one row per non-empty bucket of a slice. At most one row also holds its node list."""
    hashes = np.concatenate(sets)
    nodes = _hash_shingle_sets(sets)
    positions = np.repeat(
        np.arange(len(sets), dtype=np.uint16), _shingle_set_sizes(sets)
    )
    indexes = _deduplicate_keys(hashes, positions)
    sort_keys = np.sort(hash_to_bucket(hashes[indexes], num_buckets) << 32 | indexes)
    indexes = sort_keys & 0xFFFFFFFF
    rows = pack_by_key(
        "bucket",
        sort_keys >> 32,
        keys=hashes[indexes].astype("u4"),
        places=positions[indexes],
    )
    slice_id = _hash_shingle_sets([nodes])[0]
    has_nodes = (np.arange(len(rows)) == slice_id % max(len(rows), 1)) & (
        positions[indexes] != _SHARED_SENTINEL
    ).any()
    rows = rows.append_column("slice", pa.array(np.full(len(rows), slice_id)))
    return rows.append_column(
        "nodes", pack(nodes, lengths_to_offsets(has_nodes * len(nodes)))
    )


def _find_unique_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the text positions of a bucket's unique shingles by slice, forwarding node lists."""
    keys = np.zeros(0, "u4")
    positions = np.zeros(0, "u2")
    slice_ids = np.zeros(0, "i8")
    for rows in coalesce_batches(batches):
        keys = np.append(keys, unpack(rows["keys"], "u4"))
        positions = np.append(positions, unpack(rows["places"], "u2"))
        key_counts = pc.binary_length(rows["keys"]).to_numpy() // 4
        slice_ids = np.append(
            slice_ids, np.repeat(rows["slice"].to_numpy(), key_counts)
        )
        indexes = _deduplicate_keys(keys, positions)
        keys = keys[indexes]
        positions = positions[indexes]
        slice_ids = slice_ids[indexes]
        node_lists = rows.select(["slice", "nodes"]).filter(pc.field("nodes") != b"")
        yield from node_lists.add_column(
            1, "places", pa.nulls(len(node_lists), pa.binary())
        ).to_batches()
    unique_positions = pack_by_key(
        "slice",
        slice_ids[positions != _SHARED_SENTINEL],
        places=positions[positions != _SHARED_SENTINEL],
    )
    yield unique_positions.append_column(
        "nodes", pa.nulls(len(unique_positions), pa.binary())
    )


def _count_unique_in_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count unique shingles per node in one slice.

    Slices with identical nodes are grouped together here, and have no unique shingles.
    """
    nodes = np.zeros(0, np.int64)
    unique_counts = np.zeros(_SHARED_SENTINEL, np.int64)
    for batch in batches:
        unique_counts += np.bincount(
            unpack(batch["places"], "u2"), minlength=_SHARED_SENTINEL
        )
        if not len(nodes):
            nodes = unpack(batch["nodes"].drop_null()[:1], "i8")
    positions = np.flatnonzero(unique_counts[: len(nodes)])
    yield pa.record_batch(
        {"node": nodes[positions], "private": unique_counts[positions]}
    )
