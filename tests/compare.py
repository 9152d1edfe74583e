"""Check that Spark and DuckDB results have the same columns, types and rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.plans.crosscheck import sql_for
from tickloom.plans.dataset import TABLES


def expected_result(query_name: str, dataset_dir: Path | str) -> pa.Table:
    """Run a query's cross-check SQL on a dataset in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(dataset_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql_for(query_name)).to_arrow_table()


def to_normalized_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_type = pa.timestamp("us")
    fields = [
        (f.name, naive_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _mismatch_indices(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        values_match = np.isclose(
            left.to_numpy(), right.to_numpy(), tolerance, tolerance, equal_nan=True
        )
    else:
        values_match = pc.equal(left, right).fill_null(True).to_numpy()
    return np.flatnonzero(~(values_match & nulls_match))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by ``tolerance``."""
    actual = _sort_table(to_normalized_table(actual))
    expected = _sort_table(to_normalized_table(expected))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = _mismatch_indices(actual[name], expected[name], tolerance)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n{actual.take(mismatches[:1]).to_pylist()}"
            f"\ninstead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )
