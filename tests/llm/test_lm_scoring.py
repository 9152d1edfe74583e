"""Compare the Bloom filter n-gram model with a reference implementation using exact counts."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    executed_plan,
    random_text,
    table,
    words_of,
)
from tickloom.llm.lm_scoring import score_texts, train_ngram_model


def random_sentences(rng: random.Random, count: int) -> str:
    """Generate text from a small set of repeated phrases so that word order matters."""
    return " ".join(
        random_text(random.Random(rng.randrange(40)), 6) for _ in range(count)
    )


TRAINING_TEXTS = [
    random_sentences(random.Random(seed), 1 + seed % 30) for seed in range(120)
] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    trained_model = train_ngram_model(
        make_documents(spark, TRAINING_TEXTS), shard_text_bytes=30_000
    )
    assert trained_model.shard_count > 3
    return trained_model


def extract_ngrams(text):
    tokens = ["<start>", "<start>", *words_of(text), " "]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def exact_scores(text, prior_weight):
    counts = Counter(
        ngram
        for doc in TRAINING_TEXTS
        for ngrams in extract_ngrams(doc)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts["<start>",] = counts["<start>", "<start>"] = len(TRAINING_TEXTS)
    n_known = base_score = score = 0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (counts[unigram] + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        n_known = n_known + (counts[unigram] > 0)
        base_score = base_score + math.log10(probability)
        for ngram in higher_order_ngrams:
            probability = counts[ngram] + prior_weight * probability
            probability /= counts[ngram[:-1]] + prior_weight
        score += math.log10(probability)
    return len(extract_ngrams(text)), n_known, sum(unigram_counts), base_score, score


def test_scores_approximate_exact_count_reference(spark, model):
    rng = random.Random(500)
    texts = [
        random_sentences(rng, 20),
        random_text(rng, 300),
        random_sentences(rng, 70_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_texts(make_documents(spark, texts), model, prior_weight=50)
    assert "Exchange" not in executed_plan(scored_df)
    for row in scored_df.collect():
        *counts, base_score, score = exact_scores(row.text, 50)
        assert [row.n_tokens, row.n_known, row.train_tokens] == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.5 + 0.06 * row.n_tokens)


def test_word_order_affects_ngram_score_but_not_baseline(spark, model):
    words = random_sentences(random.Random(501), 30).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    rows = collect_by_id(score_texts(make_documents(spark, texts), model))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 50


def test_cogroup_scoring_matches_broadcast_scoring(spark, model):
    rng = random.Random(502)
    texts = [
        *(random_sentences(rng, 9) for _ in range(30)),
        random_text(rng, 500),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = make_documents(spark, texts, ids=[None, *range(len(texts) - 1)])
    cogrouped_df = score_texts(docs, model, max_broadcast_bytes=0)
    assert "CoGroups" in executed_plan(cogrouped_df)
    assert collect_by_id(cogrouped_df) == collect_by_id(score_texts(docs, model))


@pytest.mark.parametrize("limit", [10**6, -1])
def test_handles_empty_input_and_column_name_collisions(spark, limit):
    schema = "text string, score string, shard string, key string"
    docs = table(spark, [("a b", "x", "y", "z")], schema)
    empty_model = train_ngram_model(docs.limit(0))
    assert score_texts(docs, empty_model, max_broadcast_bytes=limit).collect() == [
        ("a b", 0.0, "y", "z", 3, 0, 0, 0.0)
    ]
    assert (
        score_texts(docs.limit(0), empty_model, max_broadcast_bytes=limit).collect()
        == []
    )


def test_broadcasts_filter_from_filesystem_only_spark_can_read(spark, model, tmp_path):
    mount_key = "fs.viewfs.mounttable.remote.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", "viewfs://remote/shared")
    remote_model = replace(
        model, shards=session.read.parquet(*model.shards.inputFiles())
    )
    docs = make_documents(spark, TRAINING_TEXTS[:9])
    assert collect_by_id(score_texts(docs, remote_model)) == collect_by_id(
        score_texts(docs, model)
    )
    assert list(tmp_path.glob("tickloom/broadcast-*"))
