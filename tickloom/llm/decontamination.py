"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words, lowercasing A to Z and dropping ASCII punctuation and whitespace.
Each sliding window of words (n-gram) in a benchmark question or answer becomes a pattern in an
automaton, which scans each document once regardless of the number of patterns. Matches are mapped
from word positions back to offsets in the original text. No text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.automaton import Automaton
from tickloom.llm.batches import (
    concat_bytes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    iter_slices,
    struct_array,
    unpack,
)
from tickloom.llm.frames import (
    PerWorker,
    broadcast_arrays,
    broadcast_if_small,
    num_parts,
    temp_column_name,
    text_udf,
    with_struct_fields,
)
from tickloom.llm.words import PUNCTUATION_TABLE, Words
from tickloom.sources.storage import materialize

# Enough for 2.5 million windows of 13 words. The automaton takes up to four times as many bytes.
PATTERN_BYTES_PER_AUTOMATON = 128 << 20
WINDOWS_PER_PASSAGE = 1024

_BYTES_PER_WORD = 4
_PASSAGES_SCHEMA = "item_id string, words binary, width long, windows long"
_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, "
    "item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    pattern_bytes: int = PATTERN_BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` columns.

    ``item_texts`` names the benchmark columns to search for, such as question and answer. Each is
    split into sliding windows of ``window`` words; a shorter text forms a single window. A document
    word is a hit if it is covered by a matching window. ``spans`` holds the runs of hit words as
    end-exclusive code point offsets into the original text. ``item_ids`` lists the matched items as
    sorted, distinct strings. A document is contaminated if it has any hits and they make up at
    least ``percent`` percent of its words.

    Null document and benchmark texts are treated as empty. Items with a null ID are matched but not
    listed. An empty benchmark produces no hits. To bound the broadcast size, windows totaling more
    than ``pattern_bytes`` (at four bytes per word) are sharded across automata, one pass each.
    """
    if window < 1:
        raise ValueError("window must be positive")
    passages = materialize(
        _split_passages(benchmark, item_id, item_texts, window), "benchmark-passages"
    )
    size_expr = (
        f"sum({_BYTES_PER_WORD} * width * windows + zeroifnull(octet_length(item_id)))"
    )
    num_shards = num_parts(
        passages.selectExpr(size_expr).first()[0] or 0, pattern_bytes
    )
    join_key = temp_column_name()
    findings_col = temp_column_name()
    keyed_df = docs.withColumn(join_key, F.md5(text))
    scanned_df = docs.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    for shard_id in range(num_shards):
        if shard_id:
            scanned_df = keyed_df.join(
                _hits_by_text(scanned_df, text, join_key, findings_col),
                join_key,
                "left",
            ).drop(join_key)
        shard_df = passages.filter(
            F.pmod(F.xxhash64("item_id", "words"), num_shards) == shard_id
        )
        scanned_df = scanned_df.withColumn(
            findings_col, _scan_for_matches(shard_df, text, findings_col)
        )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        with_struct_fields(scanned_df, F.col(findings_col))
        .drop(findings_col)
        .withColumn("contaminated", (n_hit > 0) & (100 * n_hit >= percent * n_words))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    annotated_df = find_contamination(wrapped_df, benchmark, **options)
    return annotated_df.filter("NOT contaminated").select("row.*")


def _split_passages(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], window: int
) -> DataFrame:
    """Split benchmark items into passages of hashed ``words``.

    Each row records its window count (``windows``) and window size (``width``). Long texts are
    split into overlapping passages so that every window is fully contained in one of them.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = Words.split(items["text"], PUNCTUATION_TABLE)
            widths = np.minimum(words.counts, window)
            total_windows = np.where(widths > 0, words.counts - widths + 1, 0)
            passage_counts = -(-total_windows // WINDOWS_PER_PASSAGE)
            row_indices = np.repeat(np.arange(len(items)), passage_counts)
            starts = WINDOWS_PER_PASSAGE * concat_ranges(
                np.zeros_like(passage_counts), passage_counts
            )
            window_counts = np.minimum(
                total_windows[row_indices] - starts, WINDOWS_PER_PASSAGE
            )
            lengths = window_counts + widths[row_indices] - 1
            hashes = words.hashes()[
                concat_ranges(words.word_offsets[row_indices] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(row_indices),
                    "words": pack(hashes, lengths_to_offsets(lengths)),
                    "width": widths[row_indices],
                    "windows": window_counts,
                }
            )

    items_df = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"),
        F.explode(F.array(*item_texts)).alias("text"),
    )
    return items_df.mapInArrow(split_batches, _PASSAGES_SCHEMA).distinct()


def _hits_by_text(
    scanned_df: DataFrame, text_col: str, join_key: str, findings_col: str
) -> DataFrame:
    """Materialize the findings so far, keyed by text hash, for only the few texts with hits."""
    hits = F.explode(
        F.filter(F.array(findings_col), lambda findings: findings.n_hit > 0)
    )
    hits = materialize(
        scanned_df.select(
            F.md5(text_col).alias(join_key), hits.alias(findings_col)
        ).distinct(),
        "hits",
    )
    return broadcast_if_small(hits, 64 + F.octet_length(F.to_json(findings_col)))


def _scan_for_matches(
    passages: DataFrame, text_col: str, prev_findings_col: str
) -> Column:
    matcher = _broadcast_matcher(passages)

    def scan(texts: pa.Array, prev_findings: pa.Array) -> pa.Array:
        return matcher.get().scan(texts, prev_findings)

    return text_udf(scan, _FINDINGS_SCHEMA)(text_col, prev_findings_col)


def _broadcast_matcher(passages: DataFrame) -> PerWorker["_Matcher"]:
    """Build an automaton from all passage windows and broadcast it once to each executor."""
    spark = passages.sparkSession
    table = passages.toArrow()
    widths = table["width"].to_numpy()
    window_counts = table["windows"].to_numpy()
    starts = concat_ranges(
        lengths_to_offsets(window_counts + widths - 1)[:-1], window_counts
    )
    words = unpack(table["words"], np.uint64)
    automaton, patterns = Automaton.build(
        words, starts, np.repeat(widths, window_counts)
    )
    order = np.argsort(patterns)
    sources = np.repeat(np.arange(len(table), dtype=np.int32), window_counts)
    load_arrays = broadcast_arrays(
        spark, patterns[order], sources[order], *vars(automaton).values()
    )

    def build_matcher(item_ids: list[str | None]) -> _Matcher:
        patterns, sources, *automaton_arrays = load_arrays()
        return _Matcher(
            Automaton(*automaton_arrays), patterns, sources, np.array(item_ids, object)
        )

    return PerWorker(spark, build_matcher, table["item_id"].to_pylist())


@dataclass(frozen=True)
class _Matcher:
    """An automaton with lookup arrays that map its matches to benchmark items.

    ``patterns`` and ``sources`` hold each window's pattern ID and source passage, sorted by pattern
    ID. ``item_ids`` holds each passage's item ID.
    """

    automaton: Automaton
    patterns: np.ndarray
    sources: np.ndarray
    item_ids: np.ndarray

    def scan(self, texts: pa.Array, prev_findings: pa.StructArray) -> pa.StructArray:
        """Scan each text and merge its findings with those from previous passes."""
        words = Words.split(texts, PUNCTUATION_TABLE)
        last_positions, patterns = self.automaton.matches(
            words.hashes(), words.word_offsets
        )
        row_indices = np.searchsorted(words.word_offsets, last_positions, "right") - 1

        matched_ids = [
            set(ids or ())
            for ids in pc.struct_field(prev_findings, "item_ids").to_pylist()
        ]
        bounds = (
            self.patterns.searchsorted(patterns, side).tolist()
            for side in ("left", "right")
        )
        for row, start, stop in set(zip(row_indices.tolist(), *bounds)):
            matched_ids[row].update(self.item_ids[self.sources[start:stop]])

        offset_mapper = _OffsetMapper(texts, words)
        word_starts, word_stops = offset_mapper.words_of(
            pc.struct_field(prev_findings, "spans")
        )
        word_starts = np.append(
            word_starts, last_positions + 1 - self.automaton.widths(patterns)
        )
        word_stops = np.append(word_stops, last_positions + 1)
        word_starts, word_stops = _merge_ranges(
            word_starts, word_stops, words.word_offsets
        )
        span_offsets = np.searchsorted(word_starts, words.word_offsets)
        return struct_array(
            n_words=words.counts,
            n_hit=np.diff(lengths_to_offsets(word_stops - word_starts)[span_offsets]),
            spans=offset_mapper.spans_of(word_starts, word_stops, span_offsets),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
        )


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges, except across text boundaries."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] + np.isin(starts[1:], boundaries) > max_stops[:-1]
    return starts[is_range_start], max_stops[np.roll(is_range_start, -1)]


class _OffsetMapper:
    """Converts between word ranges and code point offsets in the original texts."""

    def __init__(self, texts: pa.Array, words: Words):
        self._words = words
        utf8_bytes = np.frombuffer(concat_bytes(texts)[0], np.uint8)
        self._continuations = np.flatnonzero(utf8_bytes & 0xC0 == 0x80)
        self._text_starts = self._before(words.text_offsets)

    def _before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def spans_of(
        self, word_starts: np.ndarray, word_stops: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        base = np.repeat(self._text_starts[:-1], np.diff(offsets))
        start = self._words.starts[word_starts]
        end = self._words.ends[word_stops - 1]
        spans = struct_array(
            start=self._before(start) - base, end=self._before(end) - base
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)

    def words_of(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        flat_spans = spans.flatten()
        if not len(flat_spans):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        base = np.repeat(
            self._text_starts[:-1], pc.list_value_length(spans).fill_null(0)
        )
        starts = self._before(self._words.starts)
        return tuple(
            np.searchsorted(starts, base + bound.to_numpy())
            for bound in flat_spans.flatten()
        )
