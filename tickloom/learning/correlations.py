"""Pairwise return correlations between symbols.

A self-join on the hour would shuffle a row for every pair of symbols in every hour. Instead, the
correlation matrix is partitioned into tiles, and one task computes each tile from the returns of
two blocks of symbols. Only the pairs in the result are materialized as rows.
"""

import sys
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns
from tickloom.learning.regressions import MIN_OBSERVATIONS
from tickloom.operators.components import find_component_roots
from tickloom.sources.storage import checkpoint_dataframe, materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_SCHEMA = (
    "symbol_a string, symbol_b string, shared_hours bigint, correlation double"
)


def return_correlations(
    returns: DataFrame,
    min_shared_hours: int = MIN_OBSERVATIONS,
    symbols_per_block: int = 128,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of returns for each symbol pair over their shared hours.

    If ``min_correlation`` is given, pairs below it are filtered out within each tile.
    """

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, min_shared_hours)
        return (
            pairs
            if min_correlation is None
            else pairs[pairs.correlation >= min_correlation]
        )

    returns = materialize(returns.select("symbol", "hour", "log_return"), "returns")
    num_blocks = max(
        1, ceil(returns.select("symbol").distinct().count() / symbols_per_block)
    )
    replicated = extend(
        returns,
        block=f"pmod(xxhash64(symbol), {num_blocks})",
        partner=f"explode(sequence(0, {num_blocks - 1}))",
    )
    tiled = extend(
        replicated,
        tile=f"least(block, partner) * {num_blocks} + greatest(block, partner)",
    )
    return tiled.groupBy("tile").applyInPandas(correlate, _PAIRS_SCHEMA)


def _correlate_tile(returns: pd.DataFrame, min_shared_hours: int) -> pd.DataFrame:
    matrix = returns.set_index(["symbol", "block", "partner", "hour"])[
        "log_return"
    ].unstack()
    symbols, blocks, partners = (
        matrix.index.get_level_values(n).to_numpy() for n in range(3)
    )
    series = matrix.to_numpy()
    observed = (~np.isnan(series)).astype(float)
    shared_hours = observed @ observed.T
    pair_mask = np.triu(
        (shared_hours >= min_shared_hours) & (partners[:, None] == blocks), k=1
    )
    row_idx, col_idx = np.nonzero(pair_mask)
    correlations = [
        _pearson(series[i], series[row_mask]) for i, row_mask in enumerate(pair_mask)
    ]
    return pd.DataFrame(
        {
            "symbol_a": np.minimum(symbols[row_idx], symbols[col_idx]),
            "symbol_b": np.maximum(symbols[row_idx], symbols[col_idx]),
            "shared_hours": shared_hours[row_idx, col_idx].astype(np.int64),
            "correlation": np.concatenate(correlations),
        }
    )


def _pearson(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate one series with many over pairwise-complete hours; NaN if either is constant."""
    overlap = ~np.isnan(series + other_series)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the maximum first so that a constant series becomes exactly zero.
        row_max = np.where(overlap, values, -np.inf).max(axis=1, keepdims=True)
        shifted = np.where(overlap, values - row_max, 0)
        mean = shifted.sum(axis=1, keepdims=True) / overlap.sum(axis=1, keepdims=True)
        return (shifted - mean) * overlap

    x, y = demean(series), demean(other_series)
    with np.errstate(invalid="ignore"):
        scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return np.clip((x * y).sum(axis=1) / scale, -1, 1)


def correlated_groups(
    returns: DataFrame, symbols: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of strongly correlated pairs."""
    strong_pairs = return_correlations(returns, min_correlation=min_correlation)
    edges = checkpoint_dataframe(strong_pairs.select("symbol_a", "symbol_b"))
    endpoints = edges.selectExpr("explode(array(symbol_a, symbol_b)) AS symbol")
    members = (
        symbols.select("symbol")
        .distinct()
        .join(find_component_roots(edges).toDF("symbol", "root"), "symbol", "left")
        .join(
            endpoints.groupBy("symbol").agg(*aliased_columns(links="count(*)")),
            "symbol",
            "left",
        )
    )
    return extend(members, group_symbol="coalesce(root, symbol)").selectExpr(
        "symbol",
        "group_symbol",
        "count(*) OVER (PARTITION BY group_symbol) AS group_size",
        "coalesce(links, 0) AS link_count",
    )
