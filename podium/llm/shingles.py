"""Word shingle sets as sorted hash arrays, and the signatures that find similar sets."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import xxhash

BITMAP_BYTES = 256
# Sizes in one band differ by at most this factor.
BAND_GROWTH = 1.5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (one to one)."""
    values = (values ^ (values >> _SHIFT)) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> _SHIFT)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


# A word's hash is the sum of letter values times powers of an odd base; the
# inverse powers make it the same wherever the word stands in its text.
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 2**16
_POWER = _powers(_BASE, _BLOCK + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)
_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z


def word_hashes(text: bytes, beginning: int = _BLOCK) -> np.ndarray:
    """Hash of each word of a UTF-8 text, or of its first ``beginning`` bytes, letters A-Z taken as lower case."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    found, at = [], 0
    while at < len(starts):
        first = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        if ends[at] - first > _BLOCK:  # a word longer than the power table
            found.append(np.array([xxhash.xxh64_intdigest(text[first : ends[at]][: None if beginning == _BLOCK else beginning].lower())], np.uint64))
        else:
            part = _LETTER[data[first : ends[until - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _POWER[: len(part)], out=sums[1:])
            low = starts[at:until] - first
            high = np.minimum(ends[at:until] - first, low + beginning)
            found.append(mixed((sums[high] - sums[low]) * _INVERSE[low]))
        at = until
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = hashes[:count] + np.uint64(size)
    for k in range(1, size):
        total = mixed(total) + hashes[k : count + k]
    total = np.sort(mixed(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


class Threshold:
    """Similarity of at least ``percent`` of the union, in whole numbers."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def linked(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def smallest_partner(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def differences(self, size: int) -> int:
        """Most elements that a linked pair does not share, for a smaller set of this size."""
        return size * (100 - self.percent) // self.percent


@lru_cache(maxsize=None)
def bands(percent: int) -> list[tuple[int, int, int, int]]:
    """Size bands as (first size, first size beyond, parts, spare parts)."""
    limit, found, low = Threshold(percent), [], 1
    while low < 2**40:
        high = low + 1
        while limit.differences(high) == limit.differences(low) == 0:
            high += 1
        high = max(high, int(low * BAND_GROWTH))
        parts = limit.differences(high - 1) + 1
        spare = 0
        if parts > 1:
            empty = parts * math.exp(-low / parts)
            spare = math.ceil(empty + 3 * math.sqrt(empty)) + 1
        found.append((low, high, parts + spare, spare))
        low = high
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two linked sets share at least one.

    The hash space is cut into more parts than a linked pair has differences,
    so some part holds the same shingles in both. A set compares under the
    partition of its own size band and of smaller bands that can hold a
    partner. Sets with too many empty parts to be sure of a common part that
    isn't empty also give their lowest shingles, of which such a pair shares one.
    """
    size = len(shingles)
    if not size:
        return shingles
    limit, found = Threshold(percent), []
    content = mixed(shingles)
    for number, (low, high, parts, spare) in enumerate(bands(percent)):
        if low > size:
            break
        if high <= limit.smallest_partner(size):
            continue
        part = ((shingles >> _SHIFT) * np.uint64(parts)) >> _SHIFT
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        found.append(mixed(np.add.reduceat(content, starts) + mixed(part[starts] + np.uint64(number << 48))))
        if parts > 1 and parts - len(starts) > spare - 1:
            prefix = size - limit.smallest_partner(size) + 1
            found.append(mixed(shingles[:prefix] + np.uint64(number + 1)))
    return np.concatenate(found)


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each value that a shingle's lowest bits take."""
    bits = np.zeros(8 * BITMAP_BYTES, np.uint8)
    bits[(shingles & np.uint64(8 * BITMAP_BYTES - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()
