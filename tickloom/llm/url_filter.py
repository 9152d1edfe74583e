"""Classify URLs against allow and block rules using a Bloom filter cascade.

Each URL expands to a few candidate keys: the rules that would match it if they were listed. The
union of these keys is the corpus's universe. Level 0 encodes the listed keys, level 1 encodes level
0's false positives from the universe, level 2 encodes level 1's false positives from the listed
keys, and so on until a level has none (Larisch et al., "CRLite", 2017). Lookups within the universe
are then exact, at a few bytes per rule, and the pages are never joined or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import bloom
from tickloom.llm.batches import mix64, lengths_to_offsets, run_starts, hash_to_bucket
from tickloom.llm.frames import num_parts, temp_column_name
from tickloom.sources.storage import materialize

RULES_PER_CASCADE = 10_000_000
MAX_CASCADE_BYTES = 256 << 20

_LATER_LEVEL_BITS = 10


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins;
    ties prefer the longer host, then block. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty, and rules without a host or a known verdict are ignored. Lists longer than
    ``rules_per_cascade`` are applied in multiple passes to limit the broadcast size.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(
        "host != '' AND verdict IN ('allow', 'block') AND (path = '' OR path LIKE '/%')"
    )
    label_count = F.size(F.split("host", r"\.")).alias("labels")
    shapes = (
        rules.groupBy(label_count, F.length("path").alias("chars"), "verdict")
        .count()
        .collect()
    )
    rule_keys = rules.select(
        _fingerprint(F.concat("host", "path"), F.col("verdict")).alias("key")
    )

    best_col = temp_column_name()
    candidates_col = temp_column_name()
    pages = pages.withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    num_passes = num_parts(sum(shape["count"] for shape in shapes), rules_per_cascade)
    universe_size = pages.count() * len(shapes) // num_passes
    for pass_index in range(num_passes):
        pages = (materialize(pages, "judged-urls") if pass_index else pages).withColumn(
            candidates_col, _candidate_rules(shapes, pass_index, num_passes)
        )
        fingerprints = F.transform(
            candidates_col, lambda key: _fingerprint(key.rule, key.verdict)
        )
        levels = build_cascade(
            rule_keys.filter(F.pmod(F.col("key")[0], num_passes) == pass_index),
            pages.select(F.explode(fingerprints).alias("key")),
            universe_size,
        )
        matched_rule = F.get(
            candidates_col, _first_listed_index(pages, levels, fingerprints)
        )
        pages = pages.withColumn(
            best_col, F.greatest(best_col, matched_rule) if pass_index else matched_rule
        ).drop(candidates_col)
    verdict = F.coalesce(F.col(best_col).verdict, F.lit(default))
    return pages.withColumns({"rule": F.col(best_col).rule, "verdict": verdict}).drop(
        best_col
    )


def build_cascade(
    listed_keys: DataFrame, universe: DataFrame, universe_size: int
) -> list[np.ndarray]:
    """Build the cascade levels that separate ``listed_keys`` from all other keys in ``universe``.

    Both DataFrames have a ``key`` of two longs. The universe is scanned once, and only keys that
    pass level 0 are shuffled. ``universe_size`` is an estimate used to size level 0.
    """
    included = materialize(listed_keys.distinct(), "cascade-level")
    levels: list[np.ndarray] = []
    excluded = universe
    while num_keys := included.count():
        bits_per_key = (
            _LATER_LEVEL_BITS if levels else _first_level_bits(universe_size / num_keys)
        )
        num_words = bloom.required_words(num_keys, bits_per_key)
        if 8 * num_words + sum(level.nbytes for level in levels) > MAX_CASCADE_BYTES:
            raise ValueError(
                "the cascade is too large to broadcast; lower rules_per_cascade"
            )
        bits = _build_level_filter(included, len(levels), num_words)
        false_positives = _filter_by_level(excluded, bits, len(levels))
        if not levels:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        levels.append(bits)
        included, excluded = materialize(false_positives, "cascade-level"), included
    return levels


def cascade_contains(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Test each key (a row of two hashes) for membership. Members pass an odd number of levels."""
    is_listed = np.zeros(len(keys), bool)
    active_indices = np.arange(len(keys))
    for level, bits in enumerate(levels):
        active_indices = active_indices[
            bloom.contains(bits, _level_hashes(keys[active_indices], level))
        ]
        is_listed[active_indices] = level % 2 == 0
    return is_listed


def _first_level_bits(negatives_per_key: float) -> int:
    """Choose the bits per key that minimize the total size of level 0 and its false positives."""
    return min(
        (2**power for power in range(3, 32)),
        key=lambda bits: bits
        + negatives_per_key * bloom.false_positive_rate(bits) * _LATER_LEVEL_BITS,
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fingerprint(rule: Column, verdict: Column) -> Column:
    return F.array(F.xxhash64(verdict, rule), F.xxhash64(F.lit(1), rule, verdict))


def _candidate_rules(shapes: list, pass_index: int, num_passes: int) -> Column:
    """Generate a page's candidate rules for this pass, highest precedence first.

    Only shapes present in the rule list are generated. A shape is a combination of host label
    count, path length and verdict.
    """
    shape_array = F.arrays_zip(
        F.lit([shape.labels for shape in shapes]).cast("array<int>").alias("labels"),
        F.lit([shape.chars for shape in shapes]).cast("array<int>").alias("chars"),
        F.lit([shape.verdict for shape in shapes])
        .cast("array<string>")
        .alias("verdict"),
    )

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        rule = F.concat(host, F.left("path", shape.chars))
        return F.struct(
            F.length(rule).alias("chars"),
            F.length(host).alias("host_chars"),
            shape.verdict.alias("verdict"),
            rule.alias("rule"),
        )

    rules = F.transform(
        F.filter(shape_array, lambda shape: shape.chars <= F.length("path")),
        build_candidate,
    )
    if num_passes > 1:
        rules = F.filter(
            rules,
            lambda key: F.pmod(_fingerprint(key.rule, key.verdict)[0], num_passes)
            == pass_index,
        )
    return F.sort_array(rules, asc=False)


def _keys_to_numpy(keys: pa.Array) -> np.ndarray:
    return (
        pc.list_flatten(keys, recursive=True).to_numpy().view(np.uint64).reshape(-1, 2)
    )


def _level_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])


def _build_level_filter(keys: DataFrame, level: int, num_words: int) -> np.ndarray:
    """Build one level's Bloom filter. Spark aggregates the bits; only the filter is collected."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _level_hashes(_keys_to_numpy(batch["key"]), level)
            masks = bloom.bit_masks(hashes).view(np.int64)
            yield pa.record_batch(
                {"word": hash_to_bucket(hashes, num_words), "mask": masks}
            )

    word_masks = keys.mapInArrow(compute_masks, "word long, mask long")
    words = word_masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(num_words, np.uint64)
    bits[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return bits


def _filter_by_level(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    broadcast_bits = keys.sparkSession.sparkContext.broadcast(bits)

    def passes_level(key: pa.Array) -> pa.Array:
        return pa.array(
            bloom.contains(
                broadcast_bits.value, _level_hashes(_keys_to_numpy(key), level)
            )
        )

    return keys.filter(F.arrow_udf(passes_level, "boolean")("key"))


def _first_listed_index(
    pages: DataFrame, levels: list[np.ndarray], fingerprints: Column
) -> Column:
    """Return the index of each page's first listed key, or null if there is none."""
    broadcast_levels = pages.sparkSession.sparkContext.broadcast(levels)

    def find_first_match(keys: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(keys).to_numpy())
        hits = np.flatnonzero(
            cascade_contains(broadcast_levels.value, _keys_to_numpy(keys))
        )
        rows = np.searchsorted(offsets, hits, "right") - 1
        first_hits = run_starts(rows)
        index = np.full(len(keys), -1, np.int32)
        index[rows[first_hits]] = hits[first_hits] - offsets[rows[first_hits]]
        return pa.array(index, mask=index < 0)

    return F.arrow_udf(find_first_match, "int")(fingerprints)
