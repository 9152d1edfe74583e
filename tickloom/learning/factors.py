"""Extract the leading common factors of hourly returns by PCA on their correlation matrix.

Let Z be the standardized returns (symbols by hours). The correlation matrix Z Z' has the same
nonzero eigenvalues as the Gram matrix Z' Z, whose size is bounded by the number of hours. Its
leading eigenvectors are found by restarted block Krylov iteration, regardless of input size: in
each pass, Spark multiplies it by a narrow block of vectors, as a sum over symbols. Neither matrix
is materialized, and per-symbol returns and loadings are never collected to the driver.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR, bucket_number
from tickloom.functions.columns import aliased_columns
from tickloom.learning.regressions import MIN_OBSERVATIONS
from tickloom.sources.storage import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block is broadcast, and takes about 2 MB per year of history.
BLOCK_WIDTH = 32

_LOADINGS_SCHEMA = "symbol string, factor int, explained_share double, loading double"
_BLOCKS_BEFORE_RESTART = 8
_MAX_DENSE_VALUES = 1 << 22
_MIN_FACTOR_STRENGTH = 1e-6


def market_factors(
    returns: DataFrame,
    num_factors: int = 3,
    min_returns: int = MIN_OBSERVATIONS,
    tolerance: float = 1e-8,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Compute each symbol's factor loadings and each factor's explained variance ratio.

    Symbols with too few or constant returns are excluded. Missing returns are treated as zero.
    """
    series = returns.groupBy("symbol").agg(
        *aliased_columns(
            entries=f"collect_list(struct({bucket_number('hour', HOUR)} AS hour, log_return))",
            is_kept=f"count(*) >= {min_returns} AND min(log_return) < max(log_return)",
        )
    )
    series = materialize(series.filter("is_kept").drop("is_kept"), "returns")
    num_symbols = series.count()
    if not num_symbols:
        return returns.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    hours = np.sort(
        series.selectExpr("explode(entries.hour)").distinct().toArrow()[0].to_numpy()
    )
    eigenvalues, eigenvectors = _leading_eigenpairs(
        lambda block: _multiply_gram_matrix(block, series, hours),
        len(hours),
        min(num_factors, num_symbols),
        max(block_width, num_factors),
        tolerance,
    )
    return _compute_loadings(series, hours, eigenvalues, eigenvectors)


def _leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    size: int,
    k: int,
    block_width: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric matrix defined implicitly by ``matmul``."""
    basis = basis_product = np.zeros((size, 0))
    directions = np.random.default_rng(0).standard_normal((size, block_width))
    while True:
        block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        basis_product = np.hstack([basis_product, matmul(block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ basis_product)
        eigenvalues = eigenvalues[::-1][:block_width]
        rotation = rotation[:, ::-1][:, :block_width]
        eigenvectors = basis @ rotation
        directions = basis_product @ rotation - eigenvectors * eigenvalues
        if basis.shape[1] == size or np.abs(directions[:, :k]).max() <= tolerance:
            return eigenvalues[:k], eigenvectors[:, :k]
        if basis.shape[1] >= _BLOCKS_BEFORE_RESTART * block_width:
            basis = eigenvectors
            basis_product = basis_product @ rotation


def _iter_standardized_rows(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of symbols with their standardized returns (rows of Z)."""
    chunk_size = _MAX_DENSE_VALUES // len(hours) + 1
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        entry_hours, log_returns = chunk["entries"].flatten().flatten()
        row_idx = np.repeat(np.arange(len(chunk)), chunk["entries"].value_lengths())
        dense = np.zeros((len(chunk), len(hours)))
        dense[row_idx, np.searchsorted(hours, entry_hours)] = log_returns
        # Subtract the first value before centring to preserve precision in near-constant series.
        dense = dense - dense[:, :1]
        dense -= dense.mean(axis=1, keepdims=True)
        yield chunk["symbol"], dense / np.linalg.norm(dense, axis=1, keepdims=True)


def _multiply_gram_matrix(
    block: np.ndarray, series: DataFrame, hours: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix Z' Z by ``block``."""
    broadcast_block = series.sparkSession.sparkContext.broadcast(block)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_block.value.shape)
        for _, rows in _iter_standardized_rows(batches, hours):
            product += rows.T @ (rows @ broadcast_block.value)
        yield pa.record_batch(
            {"entry": np.arange(product.size), "part": product.ravel()}
        )

    partial_sums = series.mapInArrow(multiply, "entry bigint, part double")
    entries = (
        partial_sums.groupBy("entry")
        .agg(*aliased_columns(total="sum(part)"))
        .toArrow()
        .sort_by("entry")
    )
    broadcast_block.destroy()
    return entries["total"].to_numpy().reshape(block.shape)


def _compute_loadings(
    series: DataFrame,
    hours: np.ndarray,
    eigenvalues: np.ndarray,
    eigenvectors: np.ndarray,
) -> DataFrame:
    """Project Z onto the eigenvectors and orthonormalize the resulting loadings.

    Each factor's sign is chosen so that its loadings have a non-negative sum.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, rows in _iter_standardized_rows(batches, hours):
            yield pa.record_batch({"symbol": symbols, "raw": list(rows @ eigenvectors)})

    # For a factor with a near-zero eigenvalue, any direction orthogonal to the others is valid.
    raw_exprs = [
        (
            f"raw[{n}]"
            if eigenvalue > _MIN_FACTOR_STRENGTH
            else f"(xxhash64(symbol, {n}) / 1e19)"
        )
        for n, eigenvalue in enumerate(eigenvalues)
    ]
    projected = series.mapInArrow(project, "symbol string, raw array<double>")
    projected = materialize(projected, "factors")
    sums = projected.selectExpr(
        *(f"sum({a} * {b})" for a in [*raw_exprs, "1"] for b in raw_exprs)
    ).first()
    *inner_products, totals = np.reshape(sums, (-1, len(raw_exprs)))
    whitening = np.linalg.inv(np.linalg.cholesky(inner_products))
    whitening *= np.where(whitening @ totals < 0, -1, 1)[:, None]
    variance_ratios = eigenvalues.clip(0) / series.count()
    row_exprs = (
        f"{n + 1}, {variance_ratios[n]}D, "
        + " + ".join(f"{w}D * {expr}" for w, expr in zip(weights, raw_exprs))
        for n, weights in enumerate(whitening)
    )
    stack_expr = f"stack({len(raw_exprs)}, {', '.join(row_exprs)}) AS (factor, explained_share, loading)"
    return projected.selectExpr("symbol", stack_expr)
