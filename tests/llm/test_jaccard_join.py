"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    table,
    words_of,
)
from tickloom.llm import region_join
from tickloom.llm.jaccard_join import drop_near_duplicates, near_duplicates


def similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a != b and (overlap := len(left & right))
        if overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    while updates := [(a, roots[b]) for a, b in edges if roots[b] < roots[a]]:
        for node, root in updates:
            roots[node] = min(roots[node], root)
    return roots


def brute_force(texts, threshold=Fraction(4, 5), width=5):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    pairs = similar_pairs(shingle_sets, threshold)
    link_counts = Counter(a for a, _ in pairs)
    roots = component_roots(len(shingle_sets), pairs)
    return [
        (n, len(shingle_sets[n]), roots[n], link_counts[n])
        for n in range(len(shingle_sets))
    ]


def mixed_corpus(seed: int) -> list:
    """Generate duplicates, a dense cluster, a chain, shared passages, templated and unrelated texts."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [texts[0]] * 30 + [texts[1].upper()] + EDGE_CASE_TEXTS * 2
    base_text = random_text(rng, 160)
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(90)
    ]
    chain_words = random_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 440, 5)]
    passages = [random_text(rng, 55) for _ in range(6)]
    texts += [
        " ".join([*rng.sample(passages, 3), random_text(rng, 4)]) for _ in range(70)
    ]
    template = random_text(rng, 100)
    texts += [f"{template} {random_text(rng, rng.randint(8, 24))}" for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, task_load",
    [(0.8, 5, 1 << 21), (0.8, 5, 25_000), (0.55, 2, 60_000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, threshold, width, task_load
):
    texts = mixed_corpus(task_load)
    result_df = near_duplicates(
        make_documents(spark, texts),
        threshold=threshold,
        width=width,
        task_load=task_load,
    )
    assert sorted(result_df.collect()) == brute_force(
        texts, Fraction(str(threshold)), width
    )


def test_deduplication_finds_same_components_without_link_counts(spark):
    texts = mixed_corpus(1)
    deduplicated_rows = drop_near_duplicates(
        make_documents(spark, texts), task_load=60_000
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {row[2] for row in brute_force(texts)}
    )


@pytest.mark.parametrize("own_words, links", [(3, 299), (20, 0)])
def test_skips_pairwise_comparison_for_pages_sharing_template(
    spark, monkeypatch, own_words, links
):
    original_tiles, tile_dfs = region_join._tiles, []

    def spy_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(region_join, "_tiles", spy_tiles)
    template = random_text(random.Random(19), 100)
    texts = [
        " ".join([template, *(f"{n}-{i}" for i in range(own_words))])
        for n in range(300)
    ]
    rows = near_duplicates(make_documents(spark, texts), task_load=20_000).collect()
    assert {row.n_links for row in rows} == {links}
    assert [df.count() for df in tile_dfs] == [0]


def sliding_sets() -> list[set]:
    """Build overlapping integer ranges, so that every cell has members near its boundaries."""
    return [set(range(start, start + 200)) for start in range(0, 900, 3)]


def test_pivot_partitioning_within_task_preserves_links(monkeypatch):
    sets = sliding_sets()
    threshold = Fraction(19, 20)
    leaf_sizes = []
    original_join_leaf = region_join._join_leaf

    def spy_join_leaf(leaf, *args):
        leaf_sizes.append(len(leaf))
        return original_join_leaf(leaf, *args)

    monkeypatch.setattr(region_join, "_join_leaf", spy_join_leaf)
    batch = pa.record_batch(
        {
            "node": np.arange(len(sets)),
            "copies": np.ones(len(sets), int),
            "marks": pa.array([[]] * len(sets), pa.list_(pa.int64())),
            "shingles": [sorted(shingles) for shingles in sets],
        }
    )
    link_counts = Counter()
    for row in pa.Table.from_batches(
        region_join._join_region_locally(batch, threshold)
    ).to_pylist():
        link_counts[row["node"]] += row["links"]
    assert link_counts == Counter(a for a, _ in similar_pairs(sets, threshold))
    assert len(leaf_sizes) > region_join.NUM_PIVOTS
    assert sum(size**2 for size in leaf_sizes) < len(sets) ** 2 / 4


def test_pivot_partitioning_across_tasks_preserves_links(spark):
    sets, threshold = sliding_sets(), Fraction(19, 20)
    members_df = table(
        spark,
        [(0, node, 1, [], sorted(shingles)) for node, shingles in enumerate(sets)],
        "region long, node long, copies long, marks array<long>, shingles array<long>",
    )
    rows = region_join.join_regions(members_df, threshold, task_load=50_000).collect()
    link_counts = Counter()
    for row in rows:
        link_counts[row.node] += row.links
    assert link_counts == Counter(a for a, _ in similar_pairs(sets, threshold))
    edges = [
        pair for row in rows for pair in [(row.node, row.root), (row.root, row.node)]
    ]
    assert set(component_roots(len(sets), edges)) == {0}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(25)]
    long_text = random_text(
        random.Random(10), 300_000, "ka to mi ru se no ba li de fu go hi"
    )
    texts = [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[:17])]
    texts += [
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2] + long_text[::-1][: len(long_text) // 2],
    ]
    rows = sorted(near_duplicates(make_documents(spark, texts)).collect())
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_component_regardless_of_ids_and_columns(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (9, "a b"),
        (7, "other"),
        (None, "alone"),
    ]
    rows += [(3, None), (3, None), (4, "")]
    docs = table(spark, rows, "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS node", "2 AS row_key")
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        (*row, 1, 2) for row in [(7, "A  b"), *rows[4:]]
    )
    assert Counter(near_duplicates(docs).collect()) == Counter(
        [(None, 1, 7, 3), (7, 1, 7, 3), (7, 1, 7, 3), (9, 1, 7, 3), (7, 1, 7, 0)]
        + [(None, 1, None, 0), (3, 0, 3, 0), (3, 0, 3, 0), (4, 0, 4, 0)]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_words(spark, texts):
    assert sorted(
        near_duplicates(make_documents(spark, texts)).collect()
    ) == brute_force(texts)
