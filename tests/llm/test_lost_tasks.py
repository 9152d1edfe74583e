"""Test that task failures and retries on reordered rows do not change results."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import make_documents, replace_random_words, random_text
from tickloom.llm.jaccard_join import near_duplicates
from tickloom.llm.lm_scoring import score_texts, train_ngram_model
from tickloom.llm.packing import pack_documents


def with_shuffle_and_task_failures(df):
    """Randomly reorder rows within each batch and fail each task at the end of its first attempt."""

    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(reorder_and_fail_once, df.schema)


def scored(docs):
    return score_texts(
        docs, train_ngram_model(docs, shard_text_bytes=9_000), max_broadcast_bytes=0
    )


def packed(docs):
    sequences = pack_documents(docs, end_id=1)
    assert sorted(row.sequence_id for row in sequences.collect()) == list(
        range(sequences.count())
    )
    return sequences.drop("sequence_id")


@pytest.mark.parametrize("operator", [near_duplicates, scored, packed])
def test_task_retries_do_not_change_results(spark, monkeypatch, operator):
    monkeypatch.setattr("tickloom.llm.shingles.BUCKET_SHINGLES", 500)
    monkeypatch.setattr("tickloom.llm.frames.SMALL_SIDE_BYTES", 0)
    rng = random.Random(18)
    texts = [random_text(rng, 90) for _ in range(30)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:15]]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = operator(
        with_shuffle_and_task_failures(make_documents(session, texts))
    ).collect()
    assert sorted(actual) == sorted(operator(make_documents(spark, texts)).collect())
