"""Word shingles as 64-bit hashes, computed for many texts at once.

A word's hash is a polynomial over random 64-bit codes of its bytes, taken from prefix sums, so no
word is ever built as an object.  Words are separated by ASCII white space and compared with A-Z
lower-cased.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fieldreports.llm.text import byte_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_ROLL = np.uint64(0xD6E8FEB86659FD93)

_is_space = np.zeros(256, bool)
_is_space[[32, 9, 10, 11, 12, 13]] = True
_codes = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_codes[65:91] = _codes[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * _MIX1
    h = (h ^ (h >> np.uint64(33))) * _MIX2
    return h ^ (h >> np.uint64(33))


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, for runs of up to ``n`` bytes."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    ones = np.ones(n, np.uint64)
    return np.cumprod(ones * _BASE), np.cumprod(ones * inverse)


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and for each text where its words begin (one more at the end)."""
    space = _is_space[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = np.flatnonzero(~space & (first[:-1] | np.concatenate(([True], space[:-1]))))
    ends = np.flatnonzero(~space & (first[1:] | np.concatenate((space[1:], [True])))) + 1
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_codes[data] * powers[0][: len(data)])))
    hashes = mix((sums[ends] - sums[begins]) * powers[1][begins])
    return hashes, np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as the one shingle; one without words has none.
    """
    powers = base_powers(0)
    for data, offsets in byte_slices(texts):
        if len(data) > len(powers[0]):
            powers = base_powers(max(len(data), 1 << 21))
        words, bounds = word_hashes(data, offsets, powers)
        rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            rolled = rolled * _ROLL + words[k: k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(rolled[a: b - size + 1])
            else:
                short = np.uint64(0)
                for w in words[a:b]:
                    short = np.uint64((int(short) * int(_ROLL) + int(w)) % 2**64)
                yield mix(np.array([short + np.uint64(b - a)], np.uint64))[: b > a]
