"""Test that the vectorised helpers match pure Python implementations on arbitrary text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import words_of
from tickloom.llm import bloom
from tickloom.llm.batches import groups, mix64, iter_slices
from tickloom.llm.shingles import build_shingle_sets
from tickloom.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, Encoder
from tickloom.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    " ",
    "  ",
    "\n",
    "\x00",
    "'s",
    "7",
    ",",
    " ",
    "😀",
    "x" * 9,
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=30
).map("".join)
TEXTS = st.lists(st.none() | st.text() | EDGE_CASE_TEXTS)


@given(TEXTS)
@settings(deadline=None)
@pytest.mark.parametrize(
    "folding, pattern",
    [
        (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
def test_words_map_one_to_one_to_hashes(folding, pattern, texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], folding)
    expected = [words_of(text, pattern) for text in texts]
    actual = [
        words.folded[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_shingle_overlap_matches_word_ngram_overlap(texts):
    actual = [
        set(shingles.tolist())
        for shingles in build_shingle_sets(pa.array(texts, pa.string()), 3)
    ]
    expected = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in map(words_of, texts)
    ]
    overlaps = [len(a & b) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], request.param)
    )
    return tokenizer, Encoder(tokenizer.to_str())


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    tokenizer, encoder = encoders
    monkeypatch.setattr("tickloom.llm.tokenizer._REMEMBERED_IDS", 3)
    for text in ["one two three four", "three four five six", "one six"]:
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_slices_respect_limits_except_for_single_oversized_text():
    texts = pa.array(["aaa", None, "bb", "c" * 9, "d", "e", "f"])
    bounds = [
        (part.start, part.stop) for part in iter_slices(texts, max_bytes=5, max_rows=2)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 6), (6, 7)]


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3])]
    assert [group["key"].to_pylist() for group in groups(batches, "key")] == [
        [1],
        [2] * 4,
        [3],
    ]


@pytest.mark.parametrize("bits_per_entry, most", [(8, 0.04), (16, 0.007)])
def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(
    bits_per_entry, most
):
    members, non_members = mix64(np.arange(200_000, dtype=np.uint64)).reshape(2, -1)
    bits = np.zeros(bloom.required_words(len(members), bits_per_entry), np.uint64)
    bloom.add(bits, members)
    assert bloom.contains(bits, members).all()
    assert bloom.contains(bits, non_members).mean() < most
    expected = bloom.false_positive_rate(bits_per_entry)
    assert bloom.contains(bits, non_members).mean() == pytest.approx(expected, rel=0.2)
