"""Hashes of words and word shingles for a block of lines at once, with numpy.

A block is bytes of UTF-8 text whose lines end at ``\\n``. Words are runs of
bytes other than the ASCII blanks. A shingle is ``size`` consecutive words of
one line; a line with fewer words is one shingle. Hashes have 64 bits and
don't depend on the blanks between words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_U = np.uint64
_MULTIPLIERS = (_U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F))
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> _U(32))) * _MULTIPLIERS[0]
    values = (values ^ (values >> _U(29))) * _MULTIPLIERS[1]
    return values ^ (values >> _U(32))


@dataclass
class Words:
    """The words of a block: first byte and end of each, its hash and its line; sorted by place."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    lines: np.ndarray
    n_lines: int


def find_words(block: bytes) -> Words:
    data = np.frombuffer(block + b" " * 9, dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    breaks = np.flatnonzero(data[:len(block)] == 10)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))  # the 8 bytes at any place
    sizes = ends - starts
    hashes = sizes.astype(np.uint64)
    todo, offset = np.arange(len(starts)), 0
    while len(todo):  # eight more bytes of every word that has them
        rest = np.minimum(sizes[todo] - offset, 8)
        hashes[todo] = mixed(hashes[todo] ^ mixed(eight[starts[todo] + offset] & _MASKS[rest]))
        offset += 8
        todo = todo[sizes[todo] > offset]
    return Words(starts, ends, hashes, np.searchsorted(breaks, starts), len(breaks) + 1)


def find_shingles(hashes: np.ndarray, groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, group) of each shingle; ``groups`` numbers each word's line, in ascending order."""
    n = len(hashes)
    last = np.searchsorted(groups, groups, side="right")  # end of each word's line
    begins = np.ones(n, dtype=bool)
    begins[1:] = groups[1:] != groups[:-1]
    place = np.arange(n)
    found = hashes.copy()
    for step in range(1, size):
        inside = np.flatnonzero(place + step < last)
        found[inside] = mixed(found[inside] * _U(31) + hashes[inside + step])
    kept = begins | (place + size <= last)
    return found[kept], groups[kept]


def sequence_hashes(hashes: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each run of words, given the first word and the number of words of each run."""
    if not len(firsts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(hashes), dtype=np.int64) - np.repeat(firsts, sizes)
    return mixed(np.add.reduceat(mixed(hashes + place.astype(np.uint64) * _MULTIPLIERS[0]), firsts))


def blocks(texts: Sequence[str | None], size: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8, some ``size`` bytes at a time, with the number of the first."""
    start, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace"))
        total += len(held[-1])
        if total >= size:
            yield start, held
            start, held, total = i + 1, [], 0
    if held:
        yield start, held
