"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
polylogarithmic number of iterations regardless of graph diameter and never increases the edge
count. Each node's minimum neighbour is computed with an aggregate and a join, so Spark can split
the edges of a high-degree node across tasks.
"""

from pyspark.sql import DataFrame

from tickloom.functions.columns import aliased_columns
from tickloom.sources.storage import materialize

_SYMMETRIC_EDGES_EXPR = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns and no self-loops.
    """
    edges = edges.toDF("a", "b").select(
        *aliased_columns(node="greatest(a, b)", neighbour="least(a, b)")
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr("node", "neighbour AS root")
        edges = _small_star(materialize(_large_star(edges), "edges"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    degrees = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy("node")
    degrees = degrees.agg(
        *aliased_columns(degree="count(*)", smallest="min(neighbour)")
    )
    return degrees.filter("degree > 1 AND smallest < node").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        *aliased_columns(smallest="least(node, min(neighbour))")
    )
    # Materialize first: skew join optimization only applies when both sides are plain shuffles.
    return edges.join(materialize(min_neighbours, "smallest-neighbours"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
    ).filter("neighbour > node")
    return edges_to_larger.select(
        *aliased_columns(node="neighbour", neighbour="smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).select(
        *aliased_columns(
            node="if(neighbour = smallest, node, neighbour)", neighbour="smallest"
        )
    )
