"""Word-blocked Bloom filters over 64-bit hashes.

All bits for a key are stored in one 64-bit word, so a probe is a single memory access. The upper
half of the hash selects the word and the lower half selects the bits.
"""

import numpy as np

from tickloom.llm.batches import hash_to_bucket

BITS_PER_HASH = 4


def required_words(num_entries: int, bits_per_entry: float) -> int:
    """Return the filter size, in 64-bit words, needed for ``num_entries`` entries."""
    return int(num_entries * bits_per_entry) // 64 + 1


def false_positive_rate(bits_per_entry: float) -> float:
    """Return the expected false positive rate, assuming Poisson-distributed entries per word."""
    mean_entries = 64 / bits_per_entry
    entry_counts = np.arange(1, 256)
    pmf = np.exp(-mean_entries) * np.cumprod(mean_entries / entry_counts)
    return float(
        pmf @ (1 - (63 / 64) ** (BITS_PER_HASH * entry_counts)) ** BITS_PER_HASH
    )


def bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each hash sets in its word."""
    mask = np.uint64(1) << (hashes & 63)
    for bit in range(1, BITS_PER_HASH):
        mask |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return mask


def add(bits: np.ndarray, hashes: np.ndarray) -> None:
    """Insert hashes into the filter in place."""
    np.bitwise_or.at(bits, hash_to_bucket(hashes, len(bits)), bit_masks(hashes))


def contains(bits: np.ndarray, hashes: np.ndarray, start=0, length=None) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not.

    If ``bits`` holds several concatenated filters, ``start`` and ``length`` select one per hash.
    """
    mask = bit_masks(hashes)
    return (
        bits[start + hash_to_bucket(hashes, len(bits) if length is None else length)]
        & mask
    ) == mask
