"""Extract the main text of web pages using a per-site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). All
pages of a host are merged into one tree. Template boilerplate has the same structure and text on
every page, so a node's importance measures how much it varies across pages:

- presentation importance is the entropy of its styles (its sequences of child elements);
- content importance is one minus the entropy of its text blocks' distribution over the site's pages.

Both scores are aggregated bottom-up per subtree, and low-importance subtrees are pruned from each
page. Entropy cannot distinguish an article from reader comments or rotating ads, or score a
single-page site, so markup hints (``nav``, ``article``, ``class="comments"``, links) are also taken
into account.

The merge runs as two aggregations keyed by node, so a large host never ends up in a single group.
Pruning is computed once per distinct layout, and only the resulting masks are joined to the pages.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.functions.columns import aliased_columns
from tickloom.llm.batches import to_strings
from tickloom.llm.frames import broadcast_if_small, temp_column_name, text_udf
from tickloom.llm.page_outline import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    PLAIN,
    Outline,
    fingerprint,
)
from tickloom.llm.url_filter import url_host
from tickloom.sources.storage import materialize

# For a node with l styles, its children contribute ATTENUATION^l of its importance (at least half).
ATTENUATION = 0.9

# Main node scoring: a base score so repeated text still counts, and a boost for text near the headline.
_LEAST_CLAIM, _HEADLINE_PULL = 0.05, 4

_SKELETON_SCHEMA = (
    "layout long, nodes array<struct<key: long, parent: int, role: int, style: long>>, "
    "blocks array<struct<key: long, content: long, chars: long, link_chars: long>>"
)
_BLOCKS_SCHEMA = "layout long, nodes array<int>, texts array<string>"


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    outer_threshold: float = 0.8,
    inner_threshold: float = 0.2,
) -> DataFrame:
    """Add ``text``: the article's blocks in page order, one per line, with whitespace collapsed.

    A subtree is pruned if its importance relative to the page's main text is below
    ``outer_threshold``, or ``inner_threshold`` inside the article. Character references are decoded.

    Null or empty HTML yields an empty string, and malformed markup is parsed on a best-effort basis.
    Pages without a host are treated as one site. Duplicate pages count once, and because the
    thresholds are relative, a site made up of near-duplicates keeps its articles.
    """
    host = url_host(F.col(url))
    skeletons = pages.select(
        _make_parse_udf(_extract_skeleton, _SKELETON_SCHEMA)(html, host).alias("page")
    )
    skeletons = materialize(skeletons.select("page.*").distinct(), "page-skeletons")

    def compute_masks(layouts: pa.Array) -> pa.Array:
        masks = [
            content_node_mask(nodes.as_py(), outer_threshold, inner_threshold)
            for nodes in layouts
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    page_col = temp_column_name()
    layout_col = temp_column_name()
    mask_col = temp_column_name()
    layout_masks = (
        skeletons.selectExpr("layout", "posexplode(nodes) AS (number, node)")
        .select("layout", "number", "node.key", "node.parent", "node.role")
        .distinct()
        .join(build_style_tree(skeletons), "key")
        .groupBy("layout")
        .agg(
            *aliased_columns(
                nodes="sort_array(collect_list("
                "struct(number, parent, role, styles, presentation, content, chars)))"
            )
        )
        .select(
            F.col("layout").alias(layout_col),
            F.arrow_udf(compute_masks, "array<boolean>")("nodes").alias(mask_col),
        )
    )
    layout_masks = broadcast_if_small(
        materialize(layout_masks, "kept-nodes"), 32 + F.size(mask_col)
    )
    parsed = pages.withColumn(
        page_col, _make_parse_udf(_extract_blocks, _BLOCKS_SCHEMA)(html, host)
    )
    texts = F.filter(
        F.col(page_col).texts, lambda _, i: F.col(mask_col)[F.col(page_col).nodes[i]]
    )
    return (
        parsed.join(layout_masks, F.col(page_col).layout == F.col(layout_col), "left")
        .withColumn("text", F.array_join(texts, "\n"))
        .drop(page_col, layout_col, mask_col)
    )


def build_style_tree(skeletons: DataFrame) -> DataFrame:
    """Return one row per site node: ``key``, ``styles``, ``presentation``, ``content``, ``chars``.

    Both importance scores are in [0, 1], and link text adds no importance. ``chars`` is the average
    length per page of the node's own text.
    """
    styles_expr = "transform(nodes, n -> struct(n.key, true AS is_style, n.style AS value, 0L, 0L))"
    blocks_expr = (
        "transform(blocks, b -> struct(b.key, false, b.content, b.chars, b.link_chars))"
    )
    schema = "array<struct<key: long, is_style: boolean, value: long, chars: long, linked: long>>"
    features = (
        skeletons.selectExpr(
            "nodes[0].key AS site",
            f"inline(concat(cast({styles_expr} AS {schema}), cast({blocks_expr} AS {schema})))",
        )
        .groupBy("site", "key", "is_style", "value")
        .agg(
            *aliased_columns(pages="count(*)", chars="sum(chars)", linked="sum(linked)")
        )
    )
    node_stats = features.groupBy("site", "key").agg(
        *aliased_columns(
            node_pages="sum(if(is_style, pages, 0))",
            styles="count_if(is_style)",
            style_spread="sum(if(is_style, pages * ln(pages), 0))",
            content_spread="sum((chars - linked) * ln(pages))",
            all_chars="sum(chars)",
            plain_chars="sum(chars - linked)",
        )
    )
    sites = materialize(
        skeletons.groupBy(F.expr("nodes[0].key").alias("site")).count(), "sites"
    )
    content_expr = "try_divide(plain_chars - content_spread / ln(count + 1), all_chars)"
    presentation_expr = "1 - try_divide(style_spread, node_pages * ln(node_pages))"
    return node_stats.join(sites, "site").select(
        "key",
        "styles",
        *aliased_columns(
            presentation=f"round(coalesce({presentation_expr}, 1), 9)",
            content=f"round(coalesce({content_expr}, 0), 9)",
            chars="all_chars / node_pages",
        ),
    )


def content_node_mask(
    nodes: list[dict], outer_threshold: float, inner_threshold: float
) -> list[bool]:
    """Return a mask of the layout nodes to keep, given their style tree rows ordered parents first."""
    parents = [node["parent"] for node in nodes]
    roles = [node["role"] for node in nodes]
    is_boilerplate = _propagate_flags(parents, [role == FURNITURE for role in roles])
    importance, first_text_importance = _subtree_importance(nodes, is_boilerplate)
    main_idx = _find_main_node(nodes, parents, roles, is_boilerplate)
    main_path = _path_to_root(parents, main_idx)
    articles = [idx for idx in main_path if roles[idx] == ARTICLE]
    in_article = _subtree_mask(
        parents,
        articles[0] if articles else _nearest_container(parents, roles, main_idx),
    )

    mask, main_path = [], set(main_path)
    for idx, (parent, role) in enumerate(zip(parents, roles)):
        is_inside = in_article[idx] or role == HEADLINE
        threshold = (inner_threshold if is_inside else outer_threshold) * nodes[
            main_idx
        ]["content"]
        if is_boilerplate[idx] or (articles and not is_inside):
            mask.append(False)
        elif idx in main_path:
            mask.append(idx == main_idx or nodes[idx]["content"] >= threshold)
        else:
            # Outside the article, a subtree that starts with template text (e.g. "Replies") is a widget.
            is_widget = (
                not is_inside
                and first_text_importance[idx]
                < inner_threshold * nodes[main_idx]["content"]
            )
            is_attached = parent in main_path or mask[parent]
            mask.append(is_attached and importance[idx] >= threshold and not is_widget)
    return mask


def _find_main_node(
    nodes: list[dict], parents: list[int], roles: list[int], is_boilerplate: list
) -> int:
    """Find the node with the most important text, preferring one in an article or near the headline."""
    candidates = [idx for idx in range(len(nodes)) if not is_boilerplate[idx]]
    in_article = _propagate_flags(parents, [role == ARTICLE for role in roles])
    headline_idx = next((idx for idx in candidates if roles[idx] == HEADLINE), 0)
    near_headline = _subtree_mask(
        parents, _nearest_container(parents, roles, headline_idx)
    )

    def score_node(idx: int) -> tuple[bool, float]:
        weight = nodes[idx]["chars"] * (nodes[idx]["content"] + _LEAST_CLAIM)
        return in_article[idx] and weight > 0, weight * (
            _HEADLINE_PULL ** near_headline[idx]
        )

    return max(candidates, key=score_node)


def _path_to_root(parents: list[int], node_idx: int) -> list[int]:
    """Return the node followed by its ancestors, ending at the root."""
    path = [node_idx]
    while path[-1]:
        path.append(parents[path[-1]])
    return path


def _nearest_container(parents: list[int], roles: list[int], node_idx: int) -> int:
    return next(
        idx
        for idx in _path_to_root(parents, node_idx)
        if roles[idx] not in (PLAIN, HEADLINE)
    )


def _subtree_mask(parents: list[int], subtree_root: int) -> list[bool]:
    """Return a mask of ``subtree_root`` and its descendants, or all False if it is the page root."""
    return _propagate_flags(
        parents, [0 < idx == subtree_root for idx in range(len(parents))]
    )


def _propagate_flags(parents: list[int], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for idx in range(1, len(flags)):
        flags[idx] |= flags[parents[idx]]
    return flags


def _subtree_importance(
    nodes: list[dict], is_boilerplate: list[bool]
) -> tuple[list, list]:
    """Return each subtree's importance, weighted by text length, and the importance of its first text."""
    first_text_importance = [node["content"] for node in nodes]
    chars = [node["chars"] for node in nodes]
    weighted_sums = [node["chars"] * node["content"] for node in nodes]
    importance = [0.0] * len(nodes)
    has_children = [False] * len(nodes)
    for idx in range(len(nodes) - 1, -1, -1):
        node = nodes[idx]
        if is_boilerplate[idx] or not chars[idx]:
            continue
        content_weight = (
            max(ATTENUATION ** node["styles"], 0.5) if has_children[idx] else 1.0
        )
        mean_importance = weighted_sums[idx] / chars[idx]
        importance[idx] = (1 - content_weight) * node[
            "presentation"
        ] + content_weight * mean_importance
        if idx:
            has_children[node["parent"]] = True
            chars[node["parent"]] += chars[idx]
            weighted_sums[node["parent"]] += chars[idx] * importance[idx]
            first_text_importance[node["parent"]] = first_text_importance[idx]
    return importance, first_text_importance


def _make_parse_udf(extract_fn, schema: str):
    """Build a UDF over HTML and host columns that applies ``extract_fn`` to each page's outline."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def parse(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        outlines = map(Outline, to_strings(hosts), to_strings(htmls))
        return pa.array(
            [(_layout_fingerprint(page), *extract_fn(page)) for page in outlines],
            result_type,
        )

    return text_udf(parse, schema)


def _layout_fingerprint(page: Outline) -> int:
    return fingerprint(repr([(node.key, node.role) for node in page.nodes]))


def _extract_skeleton(page: Outline) -> tuple[list, list]:
    nodes = [(node.key, node.parent, node.role, node.style) for node in page.nodes]
    distinct_blocks = {
        (node_idx, text): link_chars for node_idx, text, link_chars in page.blocks
    }
    return nodes, [
        (page.nodes[node_idx].key, fingerprint(text), len(text), link_chars)
        for (node_idx, text), link_chars in distinct_blocks.items()
    ]


def _extract_blocks(page: Outline) -> tuple[list, list]:
    return [block[0] for block in page.blocks], [block[1] for block in page.blocks]
