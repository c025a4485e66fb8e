"""Nearby codewords of the binary Golay code, as join keys for words that
differ in at most two bits.

Every 23-bit word lies within three bits of exactly one codeword, named by a
12-bit index. The indices of a word and of its 23 one-bit neighbours are its
keys: one key if the codeword is at most two bits away, six otherwise. Two
words at most two bits apart share a neighbour (or one is the other's), and
so share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit upper part; error pattern of each remainder."""
    upper = np.array([_remainder(i << CHECK_BITS) for i in range(1 << LENGTH - CHECK_BITS)], dtype=np.uint32)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return upper, errors


_UPPER, _ERRORS = _tables()
_FLIPS = np.array([0] + [1 << b for b in range(LENGTH)], dtype=np.uint32)


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    words = words.astype(np.uint32)
    remainder = (words & np.uint32((1 << CHECK_BITS) - 1)) ^ _UPPER[words >> np.uint32(CHECK_BITS)]
    return (words ^ _ERRORS[remainder]) >> np.uint32(CHECK_BITS)


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the word, index) for every distinct index near each word."""
    near = np.sort(codeword_index(words.astype(np.uint32)[:, None] ^ _FLIPS[None, :]), axis=1)
    fresh = np.ones(near.shape, dtype=bool)
    fresh[:, 1:] = near[:, 1:] != near[:, :-1]
    rows, _ = np.nonzero(fresh)
    return rows, near[fresh]
