"""Compare pruned top-k vector search with brute-force pairwise scoring."""

import numpy as np
import pytest

from tests.llm.corpus import table
from tickloom.llm.vector_search import segment_statistics, top_k


def make_vectors(spark, rows, element_type="double"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_matches_brute_force(spark, metric, kind):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(5, 21)) * 6
    vectors = np.vstack([centroids[rng.integers(0, 5, 500)], np.zeros((200, 21))])
    vectors += rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    vectors = np.rint(vectors).astype(int) if kind == "long" else vectors
    vectors_df = make_vectors(spark, list(enumerate(vectors.tolist())), kind)
    result_df = top_k(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        4,
        metric=metric,
        block_values=5_000,
    )

    expected = []
    for query_id in range(0, len(vectors), 2):
        query_vector = vectors[query_id]
        terms = (
            -np.square(vectors - query_vector)
            if metric == "euclidean"
            else vectors * query_vector
        )
        scores = terms.sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_bounds_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(9).normal(size=(40, 64)).cumsum(axis=1)
    levels = [segment_statistics(vectors, length) for length in (64, 16, 4)] + [vectors]
    inner_products = [level @ level.T for level in levels]
    for coarse, fine in zip(inner_products, inner_products[1:]):
        assert (coarse >= fine - 1e-9).all()
        np.testing.assert_allclose(coarse.diagonal(), fine.diagonal())


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    rows = [
        (0, [large_value, 1]),
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [2**40, 0]),
    ]
    vectors_df = make_vectors(spark, rows, "long")
    assert sorted(top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5).collect()) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
    ]


def test_handles_edge_case_rows_empty_input_and_column_name_collisions(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, []),
        (None, [9.0, 9.0]),
    ]
    rows += list(enumerate(invalid_vectors, 10))
    vectors_df = make_vectors(spark, rows).selectExpr(
        "*", "'x' AS score", "'y' AS key", "'z' AS id"
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    assert sorted(top_k(queries_df, vectors_df, 5).collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 1, 3.0),
        (0, 3, 2, 0.0),
    ]
    assert top_k(queries_df, vectors_df.limit(0), 5).collect() == []
    assert top_k(queries_df.limit(0), vectors_df, 5).collect() == []
