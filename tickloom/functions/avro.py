"""Avro binary codec for flat records of strings, longs and doubles.

Spark's ``from_avro`` and ``to_avro`` require an extra JAR, and ``from_avro`` accepts invalid UTF-8
and overlong varints. These two Arrow UDFs replace them. Each field is vectorized across the whole
Arrow batch, so there is no Python loop over rows.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_VARINT_BYTES = 10


def decode_record(
    schema_id: Column, payload: Column, schemas: Mapping[int, StructType]
) -> Column:
    """Decode each payload with its writer schema into a struct with the fields of all ``schemas``.

    Return null if the schema is unknown or the payload is malformed. Trailing bytes are ignored.
    """
    field_types = {
        field.name: field.dataType for schema in schemas.values() for field in schema
    }
    record_type = StructType(
        [StructField(name, dtype) for name, dtype in field_types.items()]
    )

    def decode(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(payloads)
        columns = {
            name: pa.nulls(len(schema_ids), to_arrow_type(dtype))
            for name, dtype in field_types.items()
        }
        row_schema_ids = schema_ids.fill_null(-1).to_numpy()
        for writer_schema_id, schema in schemas.items():
            for field in schema:
                values = decoder.field(field, row_schema_ids == writer_schema_id)
                columns[field.name] = pc.coalesce(values, columns[field.name])
        is_valid = decoder.intact & np.isin(row_schema_ids, list(schemas))
        return pa.StructArray.from_arrays(
            columns.values(), list(columns), mask=pa.array(~is_valid)
        )

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into a later filter and decode twice.
    return F.arrow_udf(decode, record_type).asNondeterministic()(schema_id, payload)


def encode_record(schema: StructType) -> Column:
    """Encode the columns in ``schema`` as Avro. Required fields must not be null."""

    def encode(*columns: pa.Array) -> pa.Array:
        return _concat_binary(*map(_write_field, schema, columns))

    return F.arrow_udf(encode, "binary")(
        *(F.col(f.name).cast(f.dataType) for f in schema)
    )


class _BatchDecoder:
    """Vectorized decoder with one cursor per payload. ``intact`` is set to false for malformed rows."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad the buffer so reads past the last payload are safe; a later bounds check catches them.
        self.data = np.pad(np.frombuffer(data or b"", np.uint8), (0, _MAX_VARINT_BYTES))
        self.cursor = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(payloads), bool)

    def field(self, field: StructField, row_mask: np.ndarray) -> pa.Array:
        if field.nullable:
            union_index = self._varint(row_mask)
            self.intact &= (union_index == 0) | (union_index == 1)
            row_mask = union_index == 1
        readers = {"long": self._long, "double": self._double, "string": self._string}
        return readers[field.dataType.typeName()](row_mask & self.intact)

    def _varint(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        active_rows = np.flatnonzero(row_mask & self.intact)
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[self.cursor[active_rows]]
            self.cursor[active_rows] += 1
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            if byte_index == _MAX_VARINT_BYTES - 1:
                self.intact[active_rows[byte > 1]] = False
            active_rows = active_rows[byte > 0x7F]
        self.intact &= self.cursor <= self.end
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def _long(self, row_mask: np.ndarray) -> pa.Array:
        return pa.array(self._varint(row_mask), mask=~row_mask)

    def _double(self, row_mask: np.ndarray) -> pa.Array:
        doubles_by_offset = np.ndarray(
            len(self.data) - 7, "<f8", self.data, strides=(1,)
        )
        values = doubles_by_offset[np.where(row_mask, self.cursor, 0)]
        self.cursor += 8 * row_mask
        self.intact &= self.cursor <= self.end
        return pa.array(values, mask=~row_mask)

    def _string(self, row_mask: np.ndarray) -> pa.Array:
        sizes = self._varint(row_mask)
        self.intact &= (sizes >= 0) & (sizes <= self.end - self.cursor)
        sizes = np.where(self.intact, sizes, 0)
        byte_indices = np.repeat(
            self.cursor - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        self.cursor += sizes
        raw = _to_binary_array(self.data[byte_indices], sizes).dictionary_encode()
        distinct_strings = pa.array(
            map(_try_decode_utf8, raw.dictionary.to_pylist()), pa.string()
        )
        strings = distinct_strings.take(raw.indices)
        self.intact &= strings.is_valid().to_numpy(zero_copy_only=False)
        return pc.if_else(row_mask, strings, None)


def _try_decode_utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _write_long(values: pa.Array) -> pa.Array:
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 7 * _MAX_VARINT_BYTES, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    chunks = shifted[byte_mask]
    return _to_binary_array(
        np.where(chunks > 0x7F, chunks | 0x80, chunks).astype(np.uint8),
        byte_mask.sum(axis=1),
    )


def _write_double(values: pa.Array) -> pa.Array:
    numbers = values.fill_null(0.0).to_numpy()
    canonical = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
    return _to_binary_array(canonical.view(np.uint8), np.full(len(numbers), 8))


def _write_string(values: pa.Array) -> pa.Array:
    raw = values.cast(pa.binary())
    return _concat_binary(_write_long(pc.binary_length(raw)), raw)


def _write_field(field: StructField, values: pa.Array) -> pa.Array:
    writers = {"long": _write_long, "double": _write_double, "string": _write_string}
    encoded = writers[field.dataType.typeName()](values)
    if field.nullable:
        return pc.if_else(values.is_valid(), _concat_binary(b"\x02", encoded), b"\x00")
    if values.null_count:
        raise ValueError(f"required field {field.name!r} is null")
    return encoded
