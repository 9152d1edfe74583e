"""Exact set similarity join within regions, by recursive Voronoi partitioning on Jaccard distance.

Two sets are linked if their Jaccard distance is at most ``max_distance``, which is one minus the
threshold. A region is split by choosing pivots among its members. Each member's home cell is that
of its nearest pivot. By the triangle inequality, a member x can only link to a member in the cell
of another pivot p if::

    d(x, p) <= d(x, home pivot) + 2 * max_distance

so x is replicated to those cells; only the ones numbered below its home cell are needed. Cells are
split recursively, first by Spark while they are too large for a task and then inside the task,
until they are small or splitting no longer helps (Jacox and Samet, "Metric Space Similarity
Joins", 2008).

A pair may occur in several regions but is counted only once. ``marks`` deduplicates the pairs: two
members that share a mark are skipped, as they are handled elsewhere. For example, all replicas in a
cell share a mark.

The input columns are ``region``, ``node``, ``copies``, ``marks`` and ``shingles``. Pairs are never
materialized as rows: each member reports its link count and the smallest node it is connected to.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import extend, aliased_columns
from tickloom.llm.batches import coalesce_batches, groups, mix64, lengths_to_offsets
from tickloom.sources.storage import materialize

NUM_PIVOTS = 8
MAX_LEAF_SIZE = 32
MAX_TASK_LOAD = 1 << 20

# Fixed overhead added to each member's load, which also bounds the number of members per task.
_MEMBER_LOAD = 1024
_MAX_DENSE_CELLS = 1 << 21
# A split must leave at most this fraction of the pairs, so the recursion ends and never adds work.
_MAX_SPLIT_RATIO = 0.8
_EPSILON = 1e-9
_MEMBER_COLUMNS = ["region", "node", "copies", "marks", "shingles"]


def join_regions(
    members: DataFrame,
    threshold: Fraction,
    task_load: int = MAX_TASK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Self-join each region by Jaccard similarity and return ``node``, ``links`` and ``root``.

    A node may have several rows. The (node, root) edges have the same connected components as the
    similarity graph. A node's ``links`` sum to the total ``copies`` of all other nodes linked to
    it. If ``count_links`` is false, the sum is only guaranteed to be positive for a linked node,
    and dense regions are cheaper to process.
    """
    task_inputs, link_results = [], []
    while True:
        load = F.size("shingles") + F.size("marks") + _MEMBER_LOAD
        members = materialize(
            members.select(*_MEMBER_COLUMNS, load.alias("load")), "regions"
        )
        sizes = members.groupBy("region").agg(
            *aliased_columns(size="count(*)", total="sum(load)")
        )
        oversized = materialize(
            sizes.where(f"size > 2 AND total > {task_load}"), "large-regions"
        )
        task_inputs.append(
            members.join(oversized, "region", "left_anti").select(*_MEMBER_COLUMNS)
        )
        if oversized.isEmpty():
            break
        members, dense = _split_regions(
            members.join(oversized, "region"), float(1 - threshold)
        )
        if not dense.isEmpty():
            dense, core_links = _link_core_members(
                dense, float(1 - threshold), count_links
            )
            link_results.append(core_links)
            task_inputs.append(_tiles(dense, task_load))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions = (rows for rows in groups(batches, "region") if len(rows) > 1)
        for rows in coalesce_batches(
            batch for rows in regions for batch in _join_region_locally(rows, threshold)
        ):
            yield from rows.combine_chunks().to_batches()

    regions = (
        reduce(DataFrame.union, task_inputs)
        .repartition("region")
        .sortWithinPartitions("region")
    )
    link_results.append(
        regions.mapInArrow(join_partition, "node long, links long, root long")
    )
    return reduce(DataFrame.union, link_results)


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)).cast("long")


def _append_mark_if(condition: str, mark: str) -> str:
    return f"if({condition}, array_append(marks, {mark}), marks)"


def _split_regions(
    members: DataFrame, max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Split regions into Voronoi cells.

    Return the members reassigned to cells, and the members of regions too dense to split.
    """
    sample_window = Window.partitionBy("region").orderBy(F.xxhash64("region", "node"))
    pivots = (
        members.select(
            "region", "shingles", F.row_number().over(sample_window).alias("number")
        )
        .where(F.col("number") <= NUM_PIVOTS)
        .groupBy("region")
        .agg(
            F.expr("sort_array(collect_list(struct(number, shingles))).shingles").alias(
                "pivots"
            )
        )
    )
    pivots = materialize(pivots, "pivots")
    shingles = F.col("shingles")
    distances = F.zip_with(
        F.transform("pivots", lambda pivot: _intersection_size(shingles, pivot)),
        F.transform("pivots", lambda pivot: F.size(shingles) + F.size(pivot)),
        lambda overlap, total_size: 1 - overlap / (total_size - overlap),
    )
    pivot_distances = members.join(pivots, "region").select(
        "region", "node", "size", distances.alias("d")
    )
    cell_filter = f"c -> d[c] <= d[home] + {2 * max_distance + _EPSILON}D"
    pivot_distances = materialize(pivot_distances, "pivot-distances")
    assignments = extend(pivot_distances, home="array_position(d, array_min(d)) - 1")
    assignments = extend(
        assignments, cell=f"explode(filter(sequence(0, home), {cell_filter}))"
    )

    cell_sizes = assignments.groupBy("region", "size", "cell").count()
    splittable = cell_sizes.groupBy("region").agg(
        *aliased_columns(share="sum(pow(count / size, 2))")
    )
    splittable = materialize(
        splittable.where(F.col("share") <= _MAX_SPLIT_RATIO), "split-regions"
    )
    cell_members = assignments.join(splittable, "region", "left_semi").join(
        members, ["region", "node"]
    )
    cell_members = extend(
        cell_members,
        marks=_append_mark_if("cell != home", "xxhash64('visitor', region)"),
        region="xxhash64(region, cell)",
    )
    return cell_members, members.join(splittable, "region", "left_anti")


def _link_core_members(
    members: DataFrame, max_distance: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Link members near a region's centre without pairwise comparison, and mark them as processed.

    The centre is the set of shingles that occur in more than half of the members. Two members are
    linked if their distances to it sum to at most ``max_distance``, which resolves most of a large
    near-duplicate cluster. Members within half of ``max_distance`` therefore form a clique, and a
    larger set forms a star around the member nearest the centre.
    """
    centres = (
        members.selectExpr("region", "size", "explode(shingles) AS shingle")
        .groupBy("region", "size", "shingle")
        .count()
        .where("2 * count > size")
        .groupBy("region")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    overlap = _intersection_size(F.col("shingles"), F.coalesce("centre", F.array()))
    members = members.join(materialize(centres, "region-centres"), "region", "left")
    members = members.withColumn("common", overlap).selectExpr(
        *_MEMBER_COLUMNS,
        "load",
        "1 - common / (size(shingles) + array_size(centre) - common) AS radius",
    )
    members = materialize(members, "region-radii")
    in_clique = f"size(marks) = 0 AND 2 * radius <= {max_distance - _EPSILON}D"
    in_star = f"radius + nearest.radius <= {max_distance - _EPSILON}D"
    cores = members.where(in_clique if count_links else "radius IS NOT NULL").groupBy(
        "region"
    )
    cores = cores.agg(
        *aliased_columns(all_copies="sum(copies)", nearest="min(struct(radius, node))")
    )
    members = members.join(materialize(cores, "region-cores"), "region", "left")
    in_core = in_clique if count_links else in_star
    links = members.where(in_core).select(
        "node", *aliased_columns(links="all_copies - copies", root="nearest.node")
    )
    marked = extend(members, marks=_append_mark_if(in_core, "xxhash64('core', region)"))
    return marked.select(*_MEMBER_COLUMNS, "load"), links


def _tiles(members: DataFrame, task_load: int) -> DataFrame:
    """Hash-partition unsplittable regions into blocks, and make each block pair a new region.

    Members with the region's most frequent mark need not be compared with each other. They go into
    the trailing ``closed`` blocks, which are only paired with the preceding ``open`` blocks.
    """
    mark_counts = (
        members.selectExpr("region", "explode(marks) AS mark")
        .groupBy("region", "mark")
        .count()
    )
    top_marks = mark_counts.groupBy("region").agg(
        *aliased_columns(commonest="max(struct(count, mark)).mark")
    )
    members = extend(
        members.join(materialize(top_marks, "region-marks"), "region", "left"),
        is_open="NOT coalesce(array_contains(marks, commonest), false)",
    )
    block_load = max(1, task_load // 2)
    block_counts = members.groupBy("region").agg(
        *aliased_columns(
            open=f"least(count_if(is_open), ceil(sum(if(is_open, load, 0)) / {block_load}))",
            closed=f"least(count(*), ceil(sum(if(is_open, 0, load)) / {block_load}))",
        )
    )
    assignments = extend(
        members.join(
            materialize(block_counts.where("open > 0"), "region-blocks"), "region"
        ),
        block="if(is_open, pmod(xxhash64(node), open), open + pmod(xxhash64(node), closed))",
    )
    block_pairs = extend(
        assignments, other="explode(sequence(0L, open + if(is_open, closed, 0) - 1))"
    )
    return extend(
        block_pairs,
        marks=_append_mark_if("block != other", "xxhash64('block', region, block)"),
        region="xxhash64('tile', region, least(block, other), greatest(block, other))",
    ).select(*_MEMBER_COLUMNS)


def _join_region_locally(
    rows: pa.RecordBatch, threshold: Fraction, visits: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Self-join one region in memory, splitting it recursively.

    ``visits`` has one column per split so far, true for rows replicated outside their home cell.
    """
    visits = np.zeros((len(rows), 0), bool) if visits is None else visits
    if len(rows) > MAX_LEAF_SIZE:
        distances = _pivot_distances(rows, seed=visits.shape[1])
        home_cells = distances.argmin(axis=1)
        cutoffs = distances.min(axis=1) + 2 * float(1 - threshold) + _EPSILON
        cell_masks = (distances <= cutoffs[:, None]) & (
            np.arange(NUM_PIVOTS) <= home_cells[:, None]
        )
        if np.square(cell_masks.mean(axis=0)).sum() <= _MAX_SPLIT_RATIO:
            for cell, in_cell in enumerate(cell_masks.T):
                if in_cell.sum() > 1:
                    child_visits = np.column_stack([visits, home_cells != cell])[
                        in_cell
                    ]
                    yield from _join_region_locally(
                        rows.filter(in_cell), threshold, child_visits
                    )
            return
    yield _join_leaf(rows, threshold, visits)


def _pivot_distances(rows: pa.RecordBatch, seed: int) -> np.ndarray:
    sizes = pc.list_value_length(rows["shingles"]).to_numpy()
    offsets = lengths_to_offsets(sizes)
    codes, distinct_shingles = pd.factorize(rows["shingles"].flatten().to_numpy())
    sample_keys = mix64(rows["node"].to_numpy().view(np.uint64) + np.uint64(seed))
    distances = np.empty((len(rows), NUM_PIVOTS))
    for column, pivot in enumerate(np.argsort(sample_keys)[:NUM_PIVOTS]):
        in_pivot = np.zeros(len(distinct_shingles), bool)
        in_pivot[codes[offsets[pivot] : offsets[pivot + 1]]] = True
        overlaps = np.add.reduceat(in_pivot[codes], offsets[:-1], dtype=np.int64)
        distances[:, column] = 1 - overlaps / (sizes + sizes[pivot] - overlaps)
    return distances


def _join_leaf(
    rows: pa.RecordBatch, threshold: Fraction, visits: np.ndarray
) -> pa.RecordBatch:
    nodes = rows["node"].to_numpy()
    sizes = np.diff(rows["shingles"].offsets.to_numpy()).astype(np.int64)
    overlaps = _pairwise_intersection_sizes(rows["shingles"])
    union_sizes = sizes[:, None] + sizes - overlaps
    adjacency = threshold.denominator * overlaps >= threshold.numerator * union_sizes
    adjacency &= (_pairwise_intersection_sizes(rows["marks"]) == 0) & ~(
        visits @ visits.T
    )
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ rows["copies"].to_numpy()

    roots, unvisited = nodes.copy(), link_counts > 0
    for root_index in np.argsort(nodes):
        frontier = [root_index] if unvisited[root_index] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[root_index], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )


def _pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are meaningful.
    """
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    codes, _ = pd.factorize(sets.flatten().to_numpy())
    is_shared = np.bincount(codes) > 1
    entry_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[entry_mask]]
    num_columns = np.count_nonzero(is_shared)
    chunk_size = max(1, _MAX_DENSE_CELLS // len(sets))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
