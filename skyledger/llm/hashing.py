"""64-bit hashes of words, word n-grams and byte n-grams, as NumPy arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio. It is odd, so multiplying by it modulo 2**64 loses no information.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed += second
    return mixed


def hash_word_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words. The input must contain at least ``length`` values."""
    hashes = word_hashes
    for offset in range(1, length):
        hashes = combine_hashes(hashes[:-1], word_hashes[offset:])
    return hashes


def pack_leading_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the first ``length`` bytes (at most 8) of every suffix into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(256**length - 1)


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes. The input must contain at least ``length`` bytes."""
    window_size = min(length, 8)
    hashes = pack_leading_bytes(data, window_size)[: len(data) - window_size + 1]
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes
