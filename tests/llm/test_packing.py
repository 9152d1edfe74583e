"""Test that packed sequences reconstruct the tokenised documents exactly."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, table
from tickloom.llm.packing import split_power_of_two, pack_documents
from tickloom.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = split_power_of_two(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert doc_indices.tolist() == [0] * 6 + [1, 2, 3, 3, 3]


def test_packing_round_trips_and_partitions_by_length(spark, tmp_path):
    rng = random.Random(11)
    texts = (
        [random_text(rng, rng.randint(1, 200)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + [random_text(rng, 400_000)]
    )
    output_dir = tmp_path / "buckets"
    rows = pack_documents(
        make_documents(spark, texts), end_id=1, max_length=64, target=str(output_dir)
    )
    rows = sorted(rows.collect(), key=lambda row: row.start)

    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert (
            row.start == len(tokens_by_doc[row.doc_id])
            and len(row.token_ids) == 4 * row.length
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert all(
        row.doc_tokens == len(tokens_by_doc[row.doc_id]) and row.offset == 0
        for row in rows
    )

    rows.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(row.length for row in rows)
    assert {path.name for path in output_dir.glob("length=*")} == {
        f"length={2**n}" for n in range(7)
    }


def test_handles_null_and_duplicate_ids_empty_input_and_column_name_collisions(spark):
    rows = [(None, None, "x", "y"), ("a", "b", "x", "y"), ("a", "b", "x", "y")]
    docs = table(spark, rows, "doc_id string, text string, length string, task string")
    sequences = pack_documents(docs, end_id=1).collect()
    assert Counter((row.doc_id, row.length) for row in sequences) == {
        (None, 1): 1,
        ("a", 2): 2,
    }
    assert {row.sequence_id for row in sequences} == {0, 1, 2}
    assert pack_documents(docs.limit(0), end_id=1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs, end_id=1, max_length=1000)
