"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 1 << 21
COALESCE_MAX_BYTES = 1 << 24
COALESCE_MAX_BATCHES = 1 << 10

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``num_buckets`` buckets (at most 2^32), preserving order."""
    return (((hashes >> 32) * np.asarray(num_buckets, np.uint64)) >> 32).view(np.int64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = 1 << 14
) -> Iterator[slice]:
    """Yield size-bounded slices of a text array. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce consecutive batches into tables of bounded size."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if (
            buffered_bytes >= COALESCE_MAX_BYTES
            or len(buffered) == COALESCE_MAX_BATCHES
        ):
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of ``key_col``. The input must be sorted by that column."""
    buffered: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        starts = run_starts(keys).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if buffered and keys[start] != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:stop])
            current_key = keys[start]
    if buffered:
        yield pa.concat_batches(buffered)


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value that is opaque to Spark."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack(values: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack binary values produced by :func:`pack` into one flat numeric array."""
    return np.frombuffer(concat_bytes(values)[0], dtype)


def pack_by_key(
    key_col: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per run of equal ``keys``, packing each column's values for that run."""
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys))
    packed = {name: pack(values, offsets) for name, values in columns.items()}
    return pa.record_batch({key_col: keys[starts], **packed})


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.record_batch(fields).to_struct_array()
