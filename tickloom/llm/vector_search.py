"""Exact top-k vector search, pruned using per-segment means and standard deviations.

Split two vectors into segments of length l. Then, summing over the segments (Hwang et al., "A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012)::

    |q - x|^2  >=  sum l * ((mean_q - mean_x)^2 + (deviation_q - deviation_x)^2)

and, since the statistics preserve both norms, ``q . x <= sum l * (mean_q mean_x + deviation_q
deviation_x)``. The bound tightens as segments get shorter. A pair is pruned at the first
resolution where it cannot reach the query's current k-th best score, and only the remaining pairs
are scored exactly. Pruning depends on the data: it removes many pairs if vectors are clustered and
few if they are isotropic.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks is
processed as one cogroup, which returns k rows per query; nothing is broadcast or collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.llm.batches import concat_ranges, run_starts
from tickloom.llm.frames import num_parts
from tickloom.sources.storage import materialize

METRICS = ("inner_product", "euclidean")
BLOCK_VALUES = 1 << 20

# Below this squared norm, every product and squared distance of integer vectors fits in a long.
_MAX_INTEGER_SQUARED_NORM = 2.0**61
_MAX_FLOAT_SQUARED_NORM = 1e300
_REFINEMENT_FACTOR = 4
_QUERY_STEP, _CANDIDATE_STEP = 128, 2048
_EPSILON = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer id and a vector; other columns are ignored. The score is the inner
    product or the negated squared Euclidean distance: an exact long if both vectors are integral,
    otherwise a double. Ties prefer the smaller id. ``skip_own_id`` excludes candidates with the
    same id as the query.

    Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is
    large enough to overflow scores. Shorter vectors are zero-padded. Duplicate candidates each get
    a rank, while queries are deduplicated. If there are fewer than ``k`` candidates, all are
    returned.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and metric one of {METRICS}")
    input_types = (
        df.select(vector).schema[0].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, candidates = (
        _prepare_vectors(df, vec_id, vector, element_type)
        for df in (queries, candidates)
    )
    sizes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    width = max(1, *(max_dim or 0 for _, max_dim in sizes))
    num_query_blocks, num_candidate_blocks = (
        num_parts(count * width, block_values) for count, _ in sizes
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        df = df.withColumn(block_col, F.pmod(F.hash("key"), num_blocks))
        df = df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        searcher = _BlockSearch(
            _VectorBlock(query_table, width),
            _VectorBlock(candidate_table, width),
            metric,
            skip_own_id,
        )
        return searcher.best(k)

    query_groups = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    schema = f"query_id long, key long, vec_id long, score {element_type}"
    best_per_block = query_groups.cogroup(candidate_groups).applyInArrow(search, schema)
    window = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    ranked = best_per_block.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled to bound the vectors' dot products."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % segment_length)))
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Drop invalid rows and deduplicate, adding a ``copies`` count and a hash ``key``."""
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    # A null component makes the sum null, and NaN compares greater than any limit.
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    limit = (
        _MAX_INTEGER_SQUARED_NORM if element_type == "long" else _MAX_FLOAT_SQUARED_NORM
    )
    valid = rows.filter(F.col("id").isNotNull() & (squared_norm < limit))
    deduped = valid.groupBy("id", "vector").agg(F.count("*").alias("copies"))
    return materialize(deduped.withColumn("key", F.xxhash64("id", "vector")), "vectors")


class _VectorBlock:
    """A block of vectors sorted by id, with segment statistics ordered from coarse to fine."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.keys = rows["key"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        values = pc.list_flatten(rows["vector"]).to_numpy()
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.vectors = np.zeros((len(rows), width), values.dtype)
        self.vectors[np.arange(width) < lengths[:, None]] = values
        float_vectors = self.vectors.astype(np.float64, copy=False)
        self.squares = np.einsum("ij,ij->i", float_vectors, float_vectors)
        # A segment of one component is its own mean, so the finest level is the vector itself.
        self.levels, segment_length = [float_vectors], 1
        while segment_length < width:
            segment_length *= _REFINEMENT_FACTOR
            self.levels.insert(
                0, segment_statistics(float_vectors, min(segment_length, width))
            )


class _BlockSearch:
    """Top-k search of one query block against one candidate block."""

    def __init__(
        self,
        queries: _VectorBlock,
        candidates: _VectorBlock,
        metric: str,
        skip_own_id: bool,
    ):
        self._queries = queries
        self._candidates = candidates
        self._euclidean = metric == "euclidean"
        self._skip_own_id = skip_own_id

    def best(self, k: int) -> pa.Table:
        """Return at least the top ``k`` rows per query, with duplicate candidates expanded."""
        starts = range(0, max(1, len(self._queries.ids)), _QUERY_STEP)
        results = [
            np.concatenate(part)
            for part in zip(*(self._best(start, k) for start in starts))
        ]
        copies = np.minimum(self._candidates.copies[results[1]], k)
        query_idx, candidate_idx, scores = (
            np.repeat(column, copies) for column in results
        )
        return pa.table(
            {
                "query_id": self._queries.ids[query_idx],
                "key": self._queries.keys[query_idx],
                "vec_id": self._candidates.ids[candidate_idx],
                "score": scores,
            }
        )

    def _best(self, start: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = slice(start, start + _QUERY_STEP)
        thresholds = np.full(len(self._queries.ids), -np.inf)
        query_idx = candidate_idx = np.zeros(0, np.int64)
        scores = self._exact(query_idx, candidate_idx)
        for columns in _doubling_slices(len(self._candidates.ids), k):
            pairs = self._survivors(rows, columns, thresholds)
            query_idx = np.append(query_idx, pairs[0])
            candidate_idx = np.append(candidate_idx, pairs[1])
            scores = np.append(scores, self._exact(*pairs))
            order = np.lexsort((candidate_idx, -scores, query_idx))
            group_starts = run_starts(query_idx[order])
            counts = np.minimum(np.diff(group_starts, append=len(order)), k)
            kth_idx = order[group_starts[counts == k] + k - 1]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_idx = order[concat_ranges(group_starts, counts)]
            query_idx = query_idx[top_idx]
            candidate_idx = candidate_idx[top_idx]
            scores = scores[top_idx]
        return query_idx, candidate_idx, scores

    def _survivors(
        self, rows: slice, columns: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs whose score bound meets the query's threshold at every resolution."""
        queries = self._queries
        candidates = self._candidates
        squared_norm_sums = queries.squares[rows, None] + candidates.squares[columns]
        min_dot = (
            (thresholds[rows, None] + squared_norm_sums) / 2
            if self._euclidean
            else thresholds[rows, None]
        )
        min_dot = min_dot - _EPSILON * squared_norm_sums
        active = (queries.ids[rows, None] != candidates.ids[columns]) | (
            not self._skip_own_id
        )
        query_idx = np.arange(len(active)) + rows.start
        candidate_idx = np.arange(len(active.T)) + columns.start
        for left, right in zip(queries.levels, candidates.levels):
            # A dense matrix product is cheaper than gathering individual pairs until few remain.
            if np.count_nonzero(active) > active.size // 32:
                active &= left[query_idx] @ right[candidate_idx].T >= min_dot
            else:
                i, j = np.nonzero(active)
                bounds = np.einsum(
                    "ij,ij->i", left[query_idx[i]], right[candidate_idx[j]]
                )
                active[i, j] = bounds >= min_dot[i, j]
            row_mask = active.any(axis=1)
            column_mask = active.any(axis=0)
            if not (row_mask.all() and column_mask.all()):
                query_idx = query_idx[row_mask]
                candidate_idx = candidate_idx[column_mask]
                active = active[row_mask][:, column_mask]
                min_dot = min_dot[row_mask][:, column_mask]
        i, j = np.nonzero(active)
        return query_idx[i], candidate_idx[j]

    def _exact(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        scores = np.empty(len(query_idx), self._queries.vectors.dtype)
        batch_size = num_parts(BLOCK_VALUES, self._queries.vectors.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            left = self._queries.vectors[query_idx[batch]]
            right = self._candidates.vectors[candidate_idx[batch]]
            terms = -np.square(left - right) if self._euclidean else left * right
            scores[batch] = terms.sum(axis=1)
        return scores


def _doubling_slices(count: int, k: int) -> Iterator[slice]:
    """Yield slices of doubling length, so thresholds are high before most candidates are read."""
    start = 0
    while start < count:
        stop = start + min(max(start, 2 * k), _CANDIDATE_STEP)
        yield slice(start, stop)
        start = stop
