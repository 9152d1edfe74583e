"""A word-level Aho-Corasick automaton stored in flat arrays.

Each state represents a pattern prefix and takes 16 bytes, so millions of patterns fit into arrays
that all workers on an executor can share. Words are represented as 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

LANE_WORDS = 128

_ROOT = 0
_SYMBOL_BITS = 32


@dataclass(frozen=True)
class Automaton:
    """Aho-Corasick automaton with states numbered breadth-first. A pattern's ID is its end state.

    Attributes:
        vocabulary: Sorted distinct pattern words. Symbols start at 1; 0 means out of vocabulary.
            From the root, each symbol transitions to the state with the same number.
        depth_starts: The first state at each depth, starting from depth 1.
        edges: Sorted keys, one per state, encoding its parent and its last symbol.
        fallbacks: Failure links: each state's longest proper suffix that is also a state.
        outputs: Output links: each state's longest suffix that is a pattern, or the root if none.
    """

    vocabulary: np.ndarray
    depth_starts: np.ndarray
    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from non-empty slices of ``words``; also return their end states."""
        vocabulary, vocab_indices = np.unique(words, return_inverse=True)
        edges = np.zeros(1 + len(vocabulary) + (lengths - 1).sum(), np.int64)
        failure_links, outputs = np.zeros((2, len(edges)), np.int32)
        symbols = vocab_indices.astype(np.int32) + 1
        size = 1 + len(vocabulary)
        edges[:size], states = np.arange(size), symbols[starts]
        depth_starts = np.ones(lengths.max(initial=0), np.int32)
        for depth in range(len(depth_starts)):
            if depth:
                active = np.flatnonzero(lengths > depth)
                edge_keys = _edge_keys(states[active], symbols[starts[active] + depth])
                new_edges, edge_indices = np.unique(edge_keys, return_inverse=True)
                new_states = slice(size, size + len(new_edges))
                edges[new_states], states[active] = new_edges, size + edge_indices
                parents, last_symbols = np.divmod(new_edges, 1 << _SYMBOL_BITS)
                failure_links[new_states] = _next_states(
                    edges[:size], failure_links, failure_links[parents], last_symbols
                )
                outputs[new_states] = outputs[failure_links[new_states]]
                depth_starts[depth], size = new_states.start, new_states.stop
            end_states = states[lengths == depth + 1]
            outputs[end_states] = end_states
        return (
            cls(
                vocabulary,
                depth_starts,
                edges[:size],
                failure_links[:size],
                outputs[:size],
            ),
            states,
        )

    def matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last word index and pattern ID. ``offsets`` marks text boundaries."""
        positions = [np.arange(len(words))]
        patterns = [self.outputs[self._states(words, offsets)]]
        while True:
            is_match = patterns[-1] != _ROOT
            positions[-1], patterns[-1] = (
                positions[-1][is_match],
                patterns[-1][is_match],
            )
            if not is_match.any():
                return np.concatenate(positions), np.concatenate(patterns)
            positions.append(positions[-1])
            patterns.append(self.outputs[self.fallbacks[patterns[-1]]])

    def widths(self, patterns: np.ndarray) -> np.ndarray:
        """Return the number of words in each pattern."""
        return np.searchsorted(self.depth_starts, patterns, "right")

    def _states(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        The words are split into lanes that advance in lockstep. Each lane starts at the root and
        misses matches that began earlier, so the preceding lane corrects its states by overlapping
        it by the maximum pattern length.
        """
        symbols = self._symbols(words)
        continues_text = np.ones(len(words), bool)
        continues_text[offsets[offsets < len(words)]] = False
        states = np.zeros(len(words) + 1, np.int32)
        prev_states, next_states = states[:-1], states[1:]
        for step in range(min(len(words), LANE_WORDS + len(self.depth_starts))):
            positions = slice(step, None, LANE_WORDS)
            current_states = np.where(
                continues_text[positions], prev_states[positions], _ROOT
            )
            next_states[positions] = _next_states(
                self.edges, self.fallbacks, current_states, symbols[positions]
            )
        return next_states

    def _symbols(self, words: np.ndarray) -> np.ndarray:
        codes, uniques = pd.factorize(words, sort=True)
        left, right = (
            np.searchsorted(self.vocabulary, uniques, side)
            for side in ("left", "right")
        )
        return np.where(left < right, right, 0).astype(np.int32)[codes]


def _edge_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _SYMBOL_BITS | symbols


def _next_states(
    edges: np.ndarray,
    failure_links: np.ndarray,
    states: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    """Transition each state on its symbol, following failure links until an edge matches."""
    next_states = symbols.copy()
    pending = np.flatnonzero((symbols != 0) & (states != _ROOT))
    states = states[pending]
    while len(pending):
        edge_keys = _edge_keys(states, symbols[pending])
        # Sorted keys share most of their binary search path, which improves CPU cache locality.
        order = np.argsort(edge_keys)
        children = np.empty_like(edge_keys)
        children[order] = np.searchsorted(edges, edge_keys[order], "right") - 1
        has_edge = edges[children] == edge_keys
        next_states[pending[has_edge]] = children[has_edge]
        states = failure_links[states]
        unresolved = ~has_edge & (states != _ROOT)
        pending = pending[unresolved]
        states = states[unresolved]
    return next_states
