"""Vectorized word splitting, word hashing and n-gram hashing.

Separators are ASCII, so texts are processed as UTF-8 bytes. Only the letters A-Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tickloom.llm.batches import GOLDEN_GAMMA, concat_bytes, mix64

SPACE = 0x20
_SHORT_WORD_BYTES = 32


def _build_normalization_table(separators) -> bytes:
    """Build a translation table that lowercases letters and maps every separator to a space."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = _build_normalization_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_normalization_table(
    [byte for byte in range(128) if not chr(byte).isalnum()]
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into the concatenated texts."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        """Normalize texts and split them into words. Null texts produce no words."""
        raw, text_offsets = concat_bytes(texts)
        normalized = raw.translate(normalization_table)
        in_word = np.frombuffer(normalized, np.uint8) != SPACE
        continues_word = np.zeros(len(normalized) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            normalized,
            starts,
            ends,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.folded, self.starts, self.ends)


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty range to 64 bits. Short ranges are vectorized in 8-byte chunks."""
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )

    hashes = mix64(lengths.view(np.uint64) * GOLDEN_GAMMA ^ read_chunk(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_chunk(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Compute the hash of the n-gram ending at each token from the (n-1)-gram hashes.

    ``offsets`` marks the text boundaries. N-grams near the start of a text are left-padded.
    """
    prefix_hashes = np.roll(ngram_hashes, 1)
    prefix_hashes[offsets[offsets < len(tokens)]] = n
    return mix64(prefix_hashes * GOLDEN_GAMMA + tokens)
