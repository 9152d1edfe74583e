"""Encode texts as token ids using a ``tokenizers`` file, with a per-word cache.

A byte-level tokenizer never merges across word boundaries, so a text's token ids are the
concatenation of its words' ids. Each worker therefore encodes a word only once and caches the
result under a 64-bit hash. Other tokenizer types encode each text as a whole.
"""

import json
import os
import string
from array import array
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
)
from tickloom.llm.frames import PerWorker
from tickloom.llm.words import hash_byte_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

_REMEMBERED_IDS = 1 << 23
# Encoding even one word allocates hundreds of bytes, which the tokenizer never releases.
_ENCODE_BATCH_SIZE = 1024

# Byte classes. The last three start a character that is guaranteed not to be whitespace.
_OTHER, _SPACE, _NEWLINE, _MARK, _LETTER, _VISIBLE = range(6)


def load_shared_encoder(
    spark: SparkSession, path: str | None = None, *, special_tokens: bool = True
) -> PerWorker["Encoder"]:
    """Create a per-worker encoder from a tokenizer file that only the driver needs to read.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. If ``special_tokens`` is
    false, special token strings in the input are encoded as ordinary text.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}")
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        return PerWorker(spark, Encoder, file.read(), special_tokens)


class Encoder:
    """Caching tokenizer wrapper that does not insert special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_before_spaces(config)
        self._classes = _byte_classes(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if not self._by_word:
            ids, lengths = self._encode_each(to_strings(texts))
            return ids, lengths_to_offsets(lengths)
        raw, text_offsets = concat_bytes(texts)
        boundaries = self._cuts(raw, text_offsets)
        codes, unique_hashes = pd.factorize(
            hash_byte_ranges(raw, boundaries[:-1], boundaries[1:]), sort=True
        )
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        self._learn(
            unique_hashes, raw, boundaries[word_indices], boundaries[word_indices + 1]
        )
        entries = self._entries[np.searchsorted(self._hashes, unique_hashes)][codes]
        starts = entries >> 32
        lengths = entries & 0xFFFFFFFF
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return self._ids[concat_ranges(starts, lengths)], offsets

    def _cuts(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no token spans: a word's leading space and the end of its letters."""
        classes = np.frombuffer(raw.translate(self._classes), np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = (classes[:-1] == _SPACE) & (classes[1:] >= _MARK)
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
        is_boundary[1:-1] |= (classes[:-1] >= _MARK) & (classes[1:] == _NEWLINE)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        # Reset the cache: sorted word hashes, packed (start, length) entries and token ids.
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(
        self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Encode and cache any uncached words. ``hashes`` must be unique and sorted."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == len(self._hashes)
        is_new[~is_new] = self._hashes[positions[~is_new]] != hashes[~is_new]
        spans = zip(starts[is_new].tolist(), ends[is_new].tolist())
        ids, lengths = self._encode_each(
            [raw[a:b].decode(errors="replace") for a, b in spans]
        )
        offsets = len(self._ids) + lengths_to_offsets(lengths)
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._entries = np.insert(
            self._entries, positions[is_new], offsets[:-1] << 32 | np.diff(offsets)
        )
        self._ids = np.concatenate([self._ids, ids])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        ids, lengths = array("I"), []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), lengths


def _byte_classes(added_tokens: Iterable[str]) -> bytes:
    """Build the byte-to-class table. ``_MARK`` is a digit or punctuation not in any added token."""
    reserved = set("".join(added_tokens))
    classes = bytearray([_OTHER] * 256)
    for byte in (*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)):
        classes[byte] = _VISIBLE
    for letter in string.ascii_letters:
        classes[ord(letter)] = _LETTER
    for char in set(string.digits + string.punctuation) - reserved:
        classes[ord(char)] = _MARK
    classes[ord(" ")], classes[ord("\n")] = _SPACE, _NEWLINE
    return bytes(classes)


def _splits_before_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            {" ", "\n"} & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )
