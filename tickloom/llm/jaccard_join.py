"""Exact near-duplicate clustering using a metric-space self-join of word shingle sets.

1. Identical sets (distance 0) are deduplicated into one node with a copy count.
2. A node with too many shingles unique to it cannot reach the similarity threshold with any other
   node, so it is pruned. In most corpora this removes nearly all nodes.
3. The remaining candidates are assigned to initial regions by their rarest shingles.
4. :mod:`~tickloom.llm.region_join` partitions each region around pivots, replicates members near a
   boundary using the triangle inequality, and joins the cells recursively.
5. Connected components are computed from the resulting links.

Steps 2 and 3 never drop a link. They are needed because unrelated texts are all at distance 1 from
each other: with pivots sampled from the whole corpus, nearly every text would be near every boundary.

Aggregates are materialized before being joined back to their source rows, because Spark only splits
a skewed key in a join of two plain shuffles.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import extend, aliased_columns
from tickloom.llm.frames import broadcast_if_small, temp_column_name, with_struct_fields
from tickloom.llm.region_join import MAX_TASK_LOAD, join_regions
from tickloom.llm.shingles import (
    summarize_shingles,
    count_unique_shingles,
    hash_shingles,
)
from tickloom.operators.components import find_component_roots
from tickloom.sources.storage import materialize


def near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    text: str = "text",
    doc_id: str = "doc_id",
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on whitespace and ASCII letters are lowercased. Each document is represented by its
    distinct ``width``-word shingles; a shorter document is a single shingle. Two documents are linked
    if their Jaccard similarity is at least ``threshold``, compared using integer arithmetic.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked documents. Other input columns are dropped.

    A text that is null or has no words is never linked. Duplicate rows link to each other. Rows that
    share only an id are separate documents, and a null id is used as ``component_id`` only if the
    component has no other id.
    """
    clusters = _classes(
        docs, threshold, width, text, doc_id, task_load, count_links=True
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    text: str = "text",
    doc_id: str = "doc_id",
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. Texts without
    words are always kept.
    """
    clusters = _classes(
        docs, threshold, width, text, doc_id, task_load, count_links=False
    )
    key_col = temp_column_name()
    keep_col = temp_column_name()
    count_col = temp_column_name()
    duplicate_keys = (
        clusters.filter("n_links > 0")
        .groupBy(
            F.col("row_key").alias(key_col),
            F.expr("row_key = kept_row").alias(keep_col),
        )
        .agg(F.count("*").alias(count_col))
        .filter(~F.col(keep_col) | (F.col(count_col) > 1))
    )
    duplicate_keys = materialize(duplicate_keys.drop(count_col), "duplicate-rows")
    keyed_docs = docs.withColumn(key_col, F.xxhash64(doc_id, text))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys, row_bytes=32), key_col, "left_anti"
    ).drop(key_col)
    exact_duplicates = duplicate_keys.filter(F.col(keep_col))
    if exact_duplicates.isEmpty():
        return unique_docs
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(exact_duplicates, row_bytes=32), key_col, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))


def _classes(
    docs: DataFrame,
    threshold: float,
    width: int,
    text: str,
    doc_id: str,
    task_load: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's component and ``kept_row``, the ``row_key`` of the component's representative."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1], and width must be positive")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(doc_id, text).alias("row_key"),
        F.col(text).alias("text"),
    )
    sets = materialize(
        with_struct_fields(texts, summarize_shingles("text", width)).drop("text"),
        "shingle-sets",
    )
    nodes = materialize(_build_nodes(sets, texts, width), "shingle-nodes")
    candidates = materialize(
        _candidate_sets(nodes, texts, width, min_similarity), "crowded-sets"
    )
    links = join_regions(
        _assign_initial_regions(candidates, min_similarity),
        min_similarity,
        task_load,
        count_links,
    )
    return sets.join(
        _find_components(nodes, materialize(links, "set-links")), "node", "left"
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        *aliased_columns(
            component_id="coalesce(kept.doc_id, doc_id)",
            n_links="coalesce(n_links, 0)",
            kept_row="kept.row_key",
        ),
    )


def _build_nodes(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return each distinct non-empty set with its copy count, first row and unique shingle count."""
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    aggregations = aliased_columns(
        n_shingles="max(n_shingles)",
        copies="count(*)",
        first="min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))",
    )
    nodes = sets.filter("n_shingles > 0").groupBy("node").agg(*aggregations)
    return nodes.join(
        count_unique_shingles(texts.select("text"), width, total_shingles),
        "node",
        "left",
    )


def _candidate_sets(
    nodes: DataFrame, texts: DataFrame, width: int, min_similarity: Fraction
) -> DataFrame:
    """Return the shingle sets of nodes with enough shared shingles to reach ``min_similarity``."""
    n_shared = F.col("n_shingles") - F.zeroifnull("private")
    candidates = nodes.filter(
        n_shared * min_similarity.denominator
        >= F.col("n_shingles") * min_similarity.numerator
    )
    candidates = broadcast_if_small(
        candidates.select("first.row_key", "node", "copies"), row_bytes=64
    )
    candidate_texts = (
        texts.join(candidates, "row_key").select("node", "copies", "text").distinct()
    )
    return candidate_texts.select(
        "node", "copies", hash_shingles("text", width).alias("shingles")
    )


def _find_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each node with linked rows, return the link count and the component's first row (``kept``)."""
    roots = find_component_roots(links.filter("node != root").select("node", "root"))
    partials = links.selectExpr("node", "node AS root", "links").union(
        roots.selectExpr("*", "0")
    )
    totals = partials.groupBy("node").agg(
        *aliased_columns(links="sum(links)", root="min(root)")
    )
    linked_nodes = nodes.join(totals, "node", "left").select(
        "node",
        "first",
        *aliased_columns(
            root="coalesce(root, node)", n_links="copies - 1 + coalesce(links, 0)"
        ),
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"), "linked-sets")
    representatives = materialize(
        linked_nodes.groupBy("root").agg(F.min("first").alias("kept")), "kept-rows"
    )
    return linked_nodes.join(representatives, "root").select("node", "n_links", "kept")


def _assign_initial_regions(
    candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Assign sets to regions by prefix filtering, so that every linked pair shares a region.

    Shingles are ordered rarest first, and each one's leader is the smallest node containing it. For
    two linked sets, at least a ``min_similarity`` fraction of each falls at or after their first
    common shingle. That bounds the prefix to check, and a set is assigned to the region of each
    leader in its prefix. Near-duplicates have few distinct leaders, and passages common to many
    documents fall outside the prefix.
    """
    postings = candidates.selectExpr("node", "explode(shingles) AS shingle")
    leaders = postings.groupBy("shingle").agg(
        *aliased_columns(holders="count(*)", leader="min(node)")
    )
    leaders = materialize(leaders.filter("holders > 1"), "shingle-leaders")
    shingle_counts = (
        postings.join(leaders, "shingle").groupBy("node", "holders", "leader").count()
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    node_leaders = (
        shingle_counts.withColumn("rest", F.sum("count").over(suffix_window))
        .groupBy("node", "leader")
        .agg(*aliased_columns(rest="max(rest)"))
        .groupBy("node")
        .agg(*aliased_columns(leads="sort_array(collect_list(struct(leader, rest)))"))
    )
    # The smaller of two linked sets shares at least this fraction of its shingles with the other.
    min_smaller_overlap = 2 * min_similarity / (1 + min_similarity)

    def build_overlap_predicate(count_expr: str, min_overlap: Fraction) -> str:
        return f"{count_expr} * {min_overlap.denominator} >= bigint(size(shingles)) * {min_overlap.numerator}"

    assignments = extend(
        candidates.join(node_leaders, "node"),
        regions=f"filter(leads, x -> {build_overlap_predicate('x.rest', min_similarity)}).leader",
        can_be_smaller=build_overlap_predicate(
            "array_max(leads.rest)", min_smaller_overlap
        ),
    ).selectExpr("*", "posexplode(regions) AS (place, region)")
    # Mark each set with its earlier regions so a pair is counted only in its first shared region. Two
    # sets that cannot be the smaller of a pair (e.g. pages from one template) need not be compared.
    earlier_regions = "slice(regions, 1, place)"
    marks_expr = f"if(can_be_smaller, {earlier_regions}, array_append({earlier_regions}, xxhash64('larger')))"
    return assignments.select(
        "region", "node", "copies", "shingles", *aliased_columns(marks=marks_expr)
    )
