"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Follows Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantised
to a level on a logarithmic scale, and the n-gram is inserted once per level up to that level.
Probing successive levels until the first miss recovers the count without storing the n-gram.
False positives can only inflate a count, so each is capped by the counts of its two (n-1)-grams.

Each order is smoothed towards the next lower order with a Dirichlet prior::

    P(w | h) = (c(h w) + prior_weight * P(w | shorter h)) / (c(h) + prior_weight)

Texts are tokenised on whitespace, with A to Z lower-cased and one end token appended per text.

The filter is built as a table of shards, with n-grams assigned to shards by hash. If its measured
size is within the broadcast limit, scoring broadcasts it and needs no shuffle. Otherwise the probes
are shuffled to the shards. Both strategies give the same results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm import bloom
from tickloom.llm.batches import (
    coalesce_batches,
    groups,
    concat_bytes,
    mix64,
    lengths_to_offsets,
    pack,
    run_starts,
    hash_to_bucket,
    iter_slices,
    struct_array,
    unpack,
)
from tickloom.llm.frames import (
    PerWorker,
    broadcast_file,
    num_parts,
    temp_column_name,
    text_bytes,
    text_udf,
    with_struct_fields,
)
from tickloom.llm.words import WHITESPACE_TABLE, Words, extend_ngram_hashes
from tickloom.sources.storage import materialize

SHARD_TEXT_BYTES = 16 << 20
MAX_BROADCAST_BYTES = 2 << 30
SMOOTHING_COUNT = 0.1

# Minimum count per level, starting at level 1: rounded powers of sqrt(2).
LEVEL_COUNTS = np.unique(np.rint(2 ** (np.arange(120) / 2)).astype(np.int64))
# Estimated count per level, starting at level 0: the geometric mean of the level's bounds.
_LEVEL_ESTIMATES = np.r_[
    0, np.sqrt(LEVEL_COUNTS[:-1] * (LEVEL_COUNTS[1:] - 1.0)), LEVEL_COUNTS[-1]
]

_END_TOKEN_HASH = np.uint64(0xE7037ED1A0B428DB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_COUNTS_SCHEMA = (
    "shard long, words binary, word_counts binary, grams binary, gram_counts binary"
)
_SHARDS_SCHEMA = (
    "shard long, tokens long, words binary, word_counts binary, bits binary"
)
_PROBES_SCHEMA = "shard long, words binary, grams binary, group long, first long"
_PROBE_RESULTS_SCHEMA = "shard long, group long, first long, word_counts binary, word_levels binary, gram_levels binary"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CorpusStats:
    """The model's n-gram order and summary statistics of its training corpus."""

    order: int
    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model, with one row in ``shards`` per Bloom filter shard.

    Each shard stores its filter bits and the exact word counts used for the unigram baseline.
    """

    shards: DataFrame
    shard_count: int
    totals: CorpusStats
    text_bytes: int
    filter_bytes: int

    @property
    def size(self) -> int:
        """Broadcast size of the model in bytes."""
        return self.filter_bytes + 16 * self.totals.vocabulary


def train_ngram_model(
    docs: DataFrame,
    *,
    text: str = "text",
    order: int = 3,
    bits_per_entry: float = 8,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Count all n-grams up to ``order`` and encode the counts in a sharded Bloom filter.

    The false positive rate per probe is about 3% at 8 bits per entry and 0.5% at 16. Counts are
    pre-aggregated within each slice of a task, so frequent n-grams do not become hot keys. Null
    texts are treated as empty.
    """
    corpus_bytes = text_bytes(docs, text)
    shard_count = num_parts(corpus_bytes * order, shard_text_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[0]):
                yield _count_by_shard(batch[0][row_slice], order, shard_count)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_shard(batches, bits_per_entry)

    counts_df = docs.select(text).mapInArrow(count_ngrams, _COUNTS_SCHEMA)
    shards_df = materialize(
        counts_df.groupBy("shard").applyInArrow(encode, _SHARDS_SCHEMA), "ngram-filter"
    )
    sums = shards_df.selectExpr(
        "sum(tokens)", "sum(length(words)) div 8", "sum(length(bits))"
    ).first()
    token_count, vocab_size, filter_bytes = (value or 0 for value in sums)
    stats = CorpusStats(order, docs.count(), token_count, vocab_size)
    return NgramModel(shards_df, shard_count, stats, corpus_bytes, filter_bytes)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    text: str = "text",
    prior_weight: float = 1000.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each text's log10 probability as ``score``, along with a baseline and token counts.

    ``base_score`` is the log10 probability under exact unigram counts with add-0.1 smoothing.
    ``n_tokens`` is the number of tokens in the text, ``n_known`` the number of those seen in
    training, and ``train_tokens`` the total number of tokens in the training corpus.

    A null or empty text is scored as a single end token. If the training corpus was empty, all
    scores are 0.
    """
    if model.size > max_broadcast_bytes:
        return _score_with_shuffle(docs, model, text, prior_weight)
    shared_filter = _broadcast_filter(model)
    stats = model.totals

    def score_batch(texts: pa.Array) -> pa.Array:
        count_filter = shared_filter.get()
        return _compute_scores(
            texts, count_filter.levels, count_filter.exact, stats, prior_weight
        )

    return with_struct_fields(docs, text_udf(score_batch, _SCORES_SCHEMA)(text))


@dataclass(frozen=True)
class _CountFilter:
    """The shards' Bloom filters concatenated into one array, with sorted word hashes and counts."""

    bits: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Return each n-gram's quantised count: the last level matched before the first miss."""
        shard_ids = hash_to_bucket(hashes, len(self.starts))
        levels = np.zeros(len(hashes), np.int8)
        active = np.flatnonzero(self.lengths[shard_ids])
        for level in range(1, len(LEVEL_COUNTS) + 1):
            if not len(active):
                break
            entries = _entries(hashes[active], level)
            shards = shard_ids[active]
            active = active[
                bloom.contains(
                    self.bits, entries, self.starts[shards], self.lengths[shards]
                )
            ]
            levels[active] = level
        return levels

    def exact(self, hashes: np.ndarray) -> np.ndarray:
        """Return the exact count of each word, or 0 if it is out of vocabulary."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[indices] == hashes, self.word_counts[indices], 0)


def _entries(hashes: np.ndarray, level: int) -> np.ndarray:
    """Return the Bloom filter keys for n-grams at the given level.

    Only the low 32 bits of each hash are used, because the high 32 bits select the shard.
    """
    return mix64(hashes & _LOW_32_MASK | np.uint64(level << 32))


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each token, per order, and the text offsets."""
    words = Words.split(texts, WHITESPACE_TABLE)
    tokens = np.insert(words.hashes(), words.word_offsets[1:], _END_TOKEN_HASH)
    offsets = lengths_to_offsets(words.counts + 1)
    ngrams = [tokens]
    for n in range(2, order + 1):
        ngrams.append(extend_ngram_hashes(ngrams[-1], tokens, offsets, n))
    return ngrams, offsets


def _count_by_shard(texts: pa.Array, order: int, shard_count: int) -> pa.RecordBatch:
    """Count the words and n-grams in a slice of texts, returning one row per non-empty shard."""
    (tokens, *higher_orders), _ = _hash_ngrams(texts, order)
    words, word_counts = np.unique(tokens, return_counts=True)
    ngrams, ngram_counts = np.unique(
        np.concatenate([tokens[:0], *higher_orders]), return_counts=True
    )
    word_shards = hash_to_bucket(words, shard_count)
    ngram_shards = hash_to_bucket(ngrams, shard_count)
    shard_ids = np.union1d(
        word_shards[run_starts(word_shards)], ngram_shards[run_starts(ngram_shards)]
    )
    word_offsets = np.searchsorted(word_shards, np.append(shard_ids, shard_count))
    ngram_offsets = np.searchsorted(ngram_shards, np.append(shard_ids, shard_count))
    return pa.record_batch(
        {
            "shard": shard_ids,
            "words": pack(words, word_offsets),
            "word_counts": pack(word_counts.astype(np.uint32), word_offsets),
            "grams": pack(ngrams.astype(np.uint32), ngram_offsets),
            "gram_counts": pack(ngram_counts.astype(np.uint32), ngram_offsets),
        }
    )


def _merge_counts(
    acc: tuple, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new counts with the accumulated ones, returning sorted distinct keys and their sums."""
    keys = np.concatenate([acc[0], keys])
    counts = np.concatenate([acc[1], counts])
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[sort_indices], starts)


def _encode_shard(
    partial_counts: Iterator[pa.RecordBatch], bits_per_entry: float
) -> pa.RecordBatch:
    words = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ngrams = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in coalesce_batches(partial_counts):
        shard_id = batch["shard"][0].as_py()
        words = _merge_counts(
            words, unpack(batch["words"], "u8"), unpack(batch["word_counts"], "u4")
        )
        ngrams = _merge_counts(
            ngrams, unpack(batch["grams"], "u4"), unpack(batch["gram_counts"], "u4")
        )
    keys = np.concatenate([words[0], ngrams[0]])
    levels = np.searchsorted(
        LEVEL_COUNTS, np.concatenate([words[1], ngrams[1]]), "right"
    )
    bits = np.zeros(bloom.required_words(levels.sum(), bits_per_entry), np.uint64)
    for level in range(1, levels.max() + 1):
        bloom.add(bits, _entries(keys, level))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return pa.record_batch(
        {
            "shard": [shard_id],
            "tokens": [int(words[1].sum())],
            "words": [words[0].tobytes()],
            "word_counts": [words[1].tobytes()],
            "bits": [bits.tobytes()],
        }
    )


def _broadcast_filter(model: NgramModel) -> PerWorker[_CountFilter]:
    """Broadcast the filter, with one copy per executor shared by all its Python workers."""
    spark = model.shards.sparkSession
    starts = np.zeros(model.shard_count, np.int64)
    lengths = np.zeros(model.shard_count, np.uint64)

    def serialize_filter() -> Iterator[bytes]:
        words = [b""] * len(starts)
        word_counts = [b""] * len(starts)
        offset = 0
        for row in model.shards.toLocalIterator(prefetchPartitions=True):
            starts[row.shard], lengths[row.shard] = offset, len(row.bits) // 8
            words[row.shard], word_counts[row.shard] = row.words, row.word_counts
            offset += len(row.bits) // 8
            yield row.bits
        yield from (*words, *word_counts)

    read_broadcast = broadcast_file(spark, serialize_filter())
    split_points = np.cumsum([model.filter_bytes // 8, model.totals.vocabulary])

    def load_filter(starts: np.ndarray, lengths: np.ndarray) -> _CountFilter:
        bits, words, word_counts = np.split(
            read_broadcast().view(np.uint64), split_points
        )
        return _CountFilter(bits, starts, lengths, words, word_counts.view(np.int64))

    return PerWorker(spark, load_filter, starts, lengths)


def _compute_scores(
    texts: pa.Array,
    get_levels: Lookup,
    get_word_counts: Lookup,
    stats: CorpusStats,
    prior_weight: float,
) -> pa.StructArray:
    (tokens, *higher_orders), offsets = _hash_ngrams(texts, stats.order)
    text_starts = offsets[:-1]
    smoothed_total = stats.tokens + SMOOTHING_COUNT * (stats.vocabulary + 1)

    # Sorted hashes access the shards sequentially, which greatly improves CPU cache locality.
    codes, unique_hashes = pd.factorize(tokens, sort=True)
    word_counts = get_word_counts(unique_hashes)[codes]
    counts = _LEVEL_ESTIMATES[get_levels(unique_hashes)][codes]
    probabilities = np.minimum((counts + SMOOTHING_COUNT) / smoothed_total, 1)
    for ngrams in higher_orders:
        context_counts = np.roll(counts, 1)
        context_counts[text_starts] = stats.texts
        counts = np.minimum(counts, context_counts)
        nonzero = np.flatnonzero(counts)
        codes, unique_hashes = pd.factorize(ngrams[nonzero], sort=True)
        counts[nonzero] = np.minimum(
            counts[nonzero], _LEVEL_ESTIMATES[get_levels(unique_hashes)][codes]
        )
        probabilities = (counts + prior_weight * probabilities) / (
            context_counts + prior_weight
        )
    return struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.add.reduceat(word_counts > 0, text_starts, dtype=np.int64),
        train_tokens=np.full(len(texts), stats.tokens),
        base_score=np.add.reduceat(
            np.log10((word_counts + SMOOTHING_COUNT) / smoothed_total), text_starts
        ),
        score=np.add.reduceat(np.log10(probabilities), text_starts),
    )


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, text: str, prior_weight: float
) -> DataFrame:
    """Score texts without a broadcast by shuffling each slice's distinct n-grams to their shards.

    The texts are assigned row ids and materialised first, so task retries generate the same
    probes.
    """
    stats = model.totals
    shard_count = model.shard_count
    # Replicate shards so no task handles many more probes than the n-grams its shard was built from.
    replica_count = num_parts(
        text_bytes(docs, text), 2 * max(model.text_bytes, SHARD_TEXT_BYTES)
    )
    row_id_col = temp_column_name()
    group_col = temp_column_name()
    result_col = temp_column_name()

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row_id = TaskContext.get().partitionId() << 36
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch[text])
        ):
            indexed_rows = rows.append_column(
                row_id_col, pa.array(first_row_id + np.arange(len(rows)))
            )
            yield indexed_rows.append_column(
                group_col, pa.array(np.full(len(rows), first_row_id))
            )
            first_row_id += len(rows)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A slice spanning two file splits emits two sets of probes, each keyed by its first row id.
        for rows in groups(batches, group_col):
            probes = _count_by_shard(rows[text], stats.order, shard_count)
            probes = probes.select(["shard", "words", "grams"])
            for name, source_col in (("group", group_col), ("first", row_id_col)):
                probes = probes.append_column(
                    name, pa.repeat(rows[source_col][0], len(probes))
                )
            yield probes

    def score_group(rows: pa.Table, probe_results: pa.Table) -> pa.Table:
        rows = rows.sort_by(row_id_col)
        probe_results = probe_results.sort_by(
            [("first", "ascending"), ("shard", "ascending")]
        )
        batches = list(groups(probe_results.to_batches(), "first"))
        starts = np.searchsorted(
            rows[row_id_col].to_numpy(),
            [batch["first"][0].as_py() for batch in batches],
        )
        scores = [
            _score_from_probe_results(
                rows[text][start:stop], batch, stats, prior_weight
            )
            for batch, start, stop in zip(batches, starts, [*starts[1:], len(rows)])
        ]
        return rows.append_column(result_col, pa.concat_arrays(scores))

    schema = (
        StructType(list(docs.schema)).add(row_id_col, "long").add(group_col, "long")
    )
    indexed_df = materialize(docs.mapInArrow(assign_ids, schema), "scored-texts")
    probes_df = indexed_df.select(row_id_col, group_col, text).mapInArrow(
        build_probes, _PROBES_SCHEMA
    )
    probes_df = probes_df.withColumn("copy", F.pmod(F.hash("group"), replica_count))
    shards_df = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
    )
    results = probes_df.groupBy("shard", "copy").cogroup(
        shards_df.groupBy("shard", "copy")
    )
    results = materialize(
        results.applyInArrow(_probe_shard, _PROBE_RESULTS_SCHEMA), "probe-answers"
    )
    schema = StructType(list(indexed_df.schema)).add(
        result_col, StructType.fromDDL(_SCORES_SCHEMA)
    )
    scored_df = (
        indexed_df.groupBy(group_col)
        .cogroup(results.groupBy("group"))
        .applyInArrow(score_group, schema)
    )
    return with_struct_fields(scored_df, F.col(result_col)).drop(
        row_id_col, group_col, result_col
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up probes in one shard and return the packed counts and levels in probe order."""
    bits = unpack(shard["bits"], "u8")
    word_counts = unpack(shard["word_counts"], "i8")
    shard_extent = np.array([0]), np.array([len(bits)])
    count_filter = _CountFilter(
        bits, *shard_extent, unpack(shard["words"], "u8"), word_counts
    )
    words, word_offsets = concat_bytes(probes["words"])
    ngrams, ngram_offsets = concat_bytes(probes["grams"])
    words = np.frombuffer(words, "u8")
    ngrams = np.frombuffer(ngrams, "u4").astype(np.uint64)
    return pa.table(
        {
            **{name: probes[name] for name in ("shard", "group", "first")},
            "word_counts": pack(count_filter.exact(words), word_offsets // 8),
            "word_levels": pack(count_filter.levels(words), word_offsets // 8),
            "gram_levels": pack(count_filter.levels(ngrams), ngram_offsets // 4),
        }
    )


def _score_from_probe_results(
    texts: pa.Array, results: pa.RecordBatch, stats: CorpusStats, prior_weight: float
) -> pa.StructArray:
    """Score texts from their probe results, which must be sorted by hash."""
    (tokens, *higher_orders), _ = _hash_ngrams(texts, stats.order)
    words, ngrams = (
        np.sort(hashes)
        for hashes in (tokens, np.concatenate([tokens[:0], *higher_orders]))
    )
    keys = pa.array(
        np.concatenate([words[run_starts(words)], ngrams[run_starts(ngrams)]])
    )
    levels = np.append(
        unpack(results["word_levels"], "i1"), unpack(results["gram_levels"], "i1")
    )

    def make_lookup(values: np.ndarray) -> Lookup:
        return lambda query_keys: values[pc.index_in(query_keys, keys).to_numpy()]

    get_word_counts = make_lookup(unpack(results["word_counts"], "i8"))
    return _compute_scores(
        texts, make_lookup(levels), get_word_counts, stats, prior_weight
    )
