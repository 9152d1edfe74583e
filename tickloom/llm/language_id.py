"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language's vectors are clustered with spherical k-means to cover multiple styles or scripts, and a
text is assigned the language of the centroid with the highest cosine similarity.

A text is rejected if it is much further from that centroid than the language's training texts of
similar length. Length matters because a short text has too few n-grams to be close to any centroid.

Document frequencies and rejection thresholds are computed over all labelled texts. Only clustering
uses a sample, of at most ``sample_size`` texts per language. Near-duplicates count roughly once in
both clustering and thresholds, so that a large group of them cannot skew a language's statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    lengths_to_offsets,
    run_starts,
    iter_slices,
    to_strings,
    struct_array,
)
from tickloom.llm.frames import PerWorker, text_udf, with_struct_fields
from tickloom.llm.shingles import build_shingle_sets

UNDETERMINED = "und"
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
MAX_MODEL_BYTES = 256 << 20

_NUM_LENGTH_CLASSES = 40
_KMEANS_ITERATIONS = 10
_MIN_CLUSTER_SHARE = 0.1
_SLICE_LIMITS = {"max_bytes": 1 << 17, "max_rows": 256}
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHINGLE_WORDS, _TELLING_SHINGLES = 5, 4
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, length_class: int>"
)


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors, one per text, in coordinate (COO) format sorted by ``rows``."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, self.size)

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Return L2-normalized TF-IDF vectors. The square root dampens frequent n-grams at any length."""
        values = np.sqrt(self.values, dtype=np.float32) * idf[self.features]
        norms = np.sqrt(
            np.bincount(self.rows, values * values, self.size), dtype=np.float32
        )
        return replace(self, values=values / norms[self.rows])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a matrix with one row per feature."""
        feature_mask = np.zeros(NUM_FEATURES, bool)
        feature_mask[self.features] = True
        dense = np.zeros((self.size, feature_mask.sum()), np.float32)
        dense[self.rows, np.cumsum(feature_mask)[self.features] - 1] = self.values
        return dense @ matrix[feature_mask].astype(np.float64)


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count lowercased letter n-grams within words, treating word boundaries as characters."""
    values = to_strings(texts)
    code_points = np.frombuffer(
        " ".join(["", *values, ""]).encode("utf-32-le"), np.uint32
    )
    lowercase_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_map):
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_map[code_points]
    is_letter = letters != 0
    row_keys = np.arange(len(values), dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(row_keys, [len(value) + 1 for value in values])

    hashes = letters * _HASH_MULTIPLIER
    keys = [(row_keys | hashes[1:] >> 32 - FEATURE_BITS)[is_letter[1:]]]
    in_word = is_letter[:-1] | is_letter[1:]
    for size in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] + letters[size - 1 :] + np.uint32(size << 21)
        ) * _HASH_MULTIPLIER
        keys.append((row_keys[: len(hashes)] | hashes >> 32 - FEATURE_BITS)[in_word])
        in_word = in_word[:-1] & is_letter[size - 1 : -1]
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts].astype(np.int64)
    counts = np.diff(starts, append=len(keys))
    return _Vectors(
        len(values),
        distinct_keys >> FEATURE_BITS,
        distinct_keys & NUM_FEATURES - 1,
        counts,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    least_cosines: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, cosine similarity, rejection flag and length class."""
        counts = _count_ngrams(texts)
        totals = counts.totals()
        length_class = np.log2(totals + 1).astype(np.int32)
        language_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            has_ngrams = totals > 0
            similarities = (
                counts.weighted(self.idf).times(self.centroids)[has_ngrams].round(9)
            )
            language_idx[has_ngrams] = self.centroid_languages[
                similarities.argmax(axis=1)
            ]
            score[has_ngrams] = similarities.max(axis=1).clip(0, 1)
            thresholds = self.least_cosines[
                language_idx[has_ngrams], length_class[has_ngrams]
            ]
            rejected[has_ngrams] = score[has_ngrams] <= thresholds
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_idx)
        return struct_array(
            lang_pred=labels, score=score, rejected=rejected, length_class=length_class
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

    Rejected texts are still labelled with the nearest language; ties are broken alphabetically.
    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. The same
    applies to every text if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, text)
    return with_struct_fields(docs, prediction.dropFields("length_class"))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    return docs.filter(~_predict_language(docs.sparkSession, model, text).rejected)


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    centroids: int = 4,
    sample_size: int = 1000,
    min_score_ratio: float = 0.6,
    num_stddevs: float = 3.0,
    shrinkage_ngrams: int = 256,
) -> LanguageModel:
    """Fit a model on the rows that have a label and a text containing at least one letter.

    A text is rejected if its cosine similarity is both below ``min_score_ratio`` times the mean for
    its language and length class, and more than ``num_stddevs`` standard deviations below that mean.
    A single name or typo can sharply lower a short text's score, so the threshold is halved at
    ``shrinkage_ngrams`` n-grams (about fifteen words) and shrinks toward zero below that. A text in
    a shorter length class than all of its language's training examples is rejected only if it
    shares no n-gram with them.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    )

    max_languages = MAX_MODEL_BYTES // (4 * NUM_FEATURES * centroids)
    sample_cutoff = F.greatest(
        F.min("draw"), sample_size / F.approx_count_distinct("draw")
    )
    cutoffs = dict(labelled.groupBy("lang").agg(sample_cutoff).take(max_languages + 1))
    if len(cutoffs) > max_languages:
        raise ValueError(
            f"{label} has more than {max_languages} values; use fewer centroids"
        )
    languages = sorted(cutoffs)
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)

    idf = _inverse_document_frequencies(labelled)
    cutoff_map = F.create_map(
        *(F.lit(value) for pair in cutoffs.items() for value in pair)
    )
    sample = labelled.filter(F.col("draw") <= cutoff_map[F.col("lang")]).distinct()

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][:sample_size].combine_chunks()
        lang_centroids = _spherical_kmeans(_deduplicate_texts(texts), idf, centroids)
        return pa.table(
            {"lang": group["lang"][:1], "centroids": [lang_centroids.tobytes()]}
        )

    centroid_bytes = dict(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    blocks = [
        np.frombuffer(centroid_bytes[lang], np.float32).reshape(NUM_FEATURES, -1)
        for lang in languages
    ]
    centroid_languages = np.repeat(
        np.arange(len(languages)), [block.shape[1] for block in blocks]
    )
    thresholds = np.zeros((len(languages), _NUM_LENGTH_CLASSES))
    model = LanguageModel(
        languages, idf, np.hstack(blocks), centroid_languages, thresholds
    )

    mean = F.avg("score")
    stddev = F.stddev_pop("score")
    threshold = F.greatest(
        F.least(min_score_ratio * mean, mean - num_stddevs * stddev), F.lit(0.0)
    )
    class_thresholds = (
        _correct_prediction_scores(labelled, model)
        .groupBy("lang", "length_class")
        .agg(threshold)
    )
    thresholds = thresholds.copy()
    # Forward-fill: a length class without examples uses the threshold of the next shorter class.
    for lang, length_class, value in sorted(class_thresholds.collect()):
        thresholds[languages.index(lang), length_class:] = round(value, 6)
    ngram_counts = 2.0 ** np.arange(_NUM_LENGTH_CLASSES)
    return replace(
        model,
        least_cosines=thresholds * ngram_counts / (ngram_counts + shrinkage_ngrams),
    )


def _predict_language(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    shared_model = PerWorker(spark, LanguageModel, *vars(model).values())

    def classify(texts: pa.Array) -> pa.Array:
        return shared_model.get().classify(texts)

    return text_udf(classify, _PREDICTION_SCHEMA, **_SLICE_LIMITS)(text)


def _correct_prediction_scores(labelled: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``score`` of correctly classified texts, averaged per near-duplicate group.

    Texts are grouped by minimum shingle hash and then by maximum, since few edits change both.
    """
    shared_model = PerWorker(
        labelled.sparkSession, LanguageModel, *vars(model).values()
    )

    def classify_and_hash(texts: pa.Array) -> pa.Array:
        bounds = np.array(
            [
                shingles[[0, -1]]
                for shingles in build_shingle_sets(texts, _SHINGLE_WORDS)
            ],
            np.uint64,
        )
        min_hash, max_hash = bounds.view(np.int64).reshape(-1, 2).T
        return struct_array(
            found=shared_model.get().classify(texts),
            smallest=min_hash,
            largest=max_hash,
        )

    score_udf = text_udf(
        classify_and_hash,
        f"found {_PREDICTION_SCHEMA}, smallest long, largest long",
        **_SLICE_LIMITS,
    )
    correct_score = F.when(
        F.col("found.lang_pred") == F.col("lang"), F.col("found.score")
    )
    return (
        with_struct_fields(labelled, score_udf("text"))
        .groupBy("lang", "found.length_class", "smallest")
        .agg(F.min("largest").alias("largest"), F.avg(correct_score).alias("score"))
        .groupBy("lang", "length_class", "largest")
        .agg(F.avg("score").alias("score"))
    )


def _deduplicate_texts(texts: pa.Array) -> pa.Array:
    """Drop texts whose bottom-k shingle hashes overlap with those of an earlier text."""
    seen, is_new = set(), []
    for chunk in iter_slices(texts):
        for shingles in build_shingle_sets(texts[chunk], _SHINGLE_WORDS):
            signature = shingles[:_TELLING_SHINGLES].tolist()
            is_new.append(seen.isdisjoint(signature))
            seen.update(signature)
    return texts.filter(is_new)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total document count.
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[NUM_FEATURES] += len(batch)
            for chunk in iter_slices(batch["text"], **_SLICE_LIMITS):
                features = _count_ngrams(batch["text"][chunk]).features
                counts += np.bincount(features, minlength=len(counts))
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partition_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partition_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _spherical_kmeans(texts: pa.Array, idf: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return up to ``n_clusters`` unit-length centroids as columns, seeded from the first texts."""
    batches = [
        _count_ngrams(texts[chunk]).weighted(idf)
        for chunk in iter_slices(texts, **_SLICE_LIMITS)
    ]
    offsets = lengths_to_offsets([batch.size for batch in batches])
    rows = np.concatenate(
        [batch.rows + offset for batch, offset in zip(batches, offsets)]
    )
    features = np.concatenate([batch.features for batch in batches])
    values = np.concatenate([batch.values for batch in batches])

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            labels[rows] * NUM_FEATURES + features,
            values,
            (n_clusters + 1) * NUM_FEATURES,
        )
        sums = sums.reshape(-1, NUM_FEATURES)[:n_clusters]
        norms = np.linalg.norm(sums, axis=1)
        return (sums[norms > 0] / norms[norms > 0, None]).T.astype(np.float32)

    centroids = compute_centroids(np.minimum(np.arange(len(texts)), n_clusters))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [batch.times(centroids).argmax(axis=1) for batch in batches]
        )
        centroids = compute_centroids(labels)
    # Drop small clusters, or a few mislabelled texts could score highly against their own centroid.
    sizes = np.bincount(labels)
    return compute_centroids(
        np.where(sizes[labels] >= _MIN_CLUSTER_SHARE * sizes.max(), labels, n_clusters)
    )
