"""Test the pipeline on a synthetic corpus with one injected test case per stage."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import replace_random_words, random_text, table
from tickloom.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = random_text(random.Random(15), 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = table(
        spark, [(0, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_output_sequences_are_filtered_deduplicated_and_redacted(spark, folder):
    rng = random.Random(16)
    clean_texts = {doc_id: random_text(rng, 120) for doc_id in range(40)} | {
        40: random_text(rng, 100_000)
    }
    text_before_email = random_text(rng, 120)
    injected_texts = {
        50: random_text(rng, 120, "wy dd ll gw yn ff"),
        51: clean_texts[0],
        52: replace_random_words(rng, clean_texts[1], 1),
        53: f"{random_text(rng, 90)} {BENCHMARK_QUESTION}",
        54: f"{text_before_email} someone@example.org",
        55: None,
        56: "",
    }
    rows = [
        (doc_id, text, "aa", "web", 0)
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[2], (None, clean_texts[3], None, None, None)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = defaultdict(list)
    for sequence in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        assert sequence.ids_crc32 == zlib.crc32(sequence.token_ids)
        tokens_by_doc[sequence.doc_id] += np.frombuffer(
            sequence.token_ids, "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == clean_texts | {54: f"{text_before_email} <EMAIL>"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_handle_edge_case_rows(spark, folder, name, stage):
    text = random_text(random.Random(17), 50)
    rows = [
        (1, text, "aa", None, len(text)),
        (None,) * 5,
        (None,) * 5,
        (2, "", "aa", "web", 0),
    ]
    colliding_columns = (
        "score",
        "rejected",
        "component_id",
        "contaminated",
        "spans",
        "n_words",
    )
    docs = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'kept' AS {x}" for x in colliding_columns)
    )
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert docs.first() in result_df.collect()


def test_empty_corpus_produces_no_sequences(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
