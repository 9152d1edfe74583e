"""Test the automaton against a brute-force search for every pattern at every word position."""

from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.automaton import Automaton
from tickloom.llm.batches import lengths_to_offsets

PATTERNS = st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=7), max_size=12)
TEXTS = st.lists(st.lists(st.sampled_from([0, 1, 1, 2, 2, 3]), max_size=40), max_size=5)


def flatten_sequences(sequences):
    words = np.array([word for sequence in sequences for word in sequence], np.uint64)
    return words, lengths_to_offsets([len(sequence) for sequence in sequences])


@given(PATTERNS, TEXTS, st.sampled_from([1, 2, 5, 128]))
@settings(deadline=None, max_examples=300)
def test_finds_each_match_once_regardless_of_lane_size(patterns, texts, lane_words):
    words, offsets = flatten_sequences(patterns)
    automaton, end_states = Automaton.build(words, offsets[:-1], np.diff(offsets))
    assert automaton.widths(end_states).tolist() == [
        len(pattern) for pattern in patterns
    ]

    texts = [*texts, *patterns, sum(patterns, [])]
    words, offsets = flatten_sequences(texts)
    with patch("tickloom.llm.automaton.LANE_WORDS", lane_words):
        actual = automaton.matches(words, offsets)
    expected = {
        (offset + start + len(pattern) - 1, end_state)
        for pattern, end_state in zip(patterns, end_states)
        for text, offset in zip(texts, offsets)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*actual)) == sorted(expected)
