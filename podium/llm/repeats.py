"""Repeated passages in a byte sequence: anchors to find them and an enhanced suffix array to measure them."""

from __future__ import annotations

import numpy as np

from podium.llm.shingles import mixed

# A passage counts as repeated from this many bytes on.
LENGTH = 100
GRAM = 32
# Every LENGTH bytes hold this many grams, the lowest of which is an anchor.
SPREAD = LENGTH - GRAM + 1
# What surrounds an anchor in the passages of LENGTH bytes that hold it.
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
# Ends each context in the suffix array; no byte of UTF-8 either.
BREAK = 0xFE
WIDTH = CONTEXT + 1
# The suffix array compares this many bytes: a whole context.
DEPTH = 256
# Stands for what lies beyond a text; UTF-8 has no such byte.
BEYOND = 0xFF

_BASE = 0x9E3779B97F4A7C15
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def padded(text: bytes) -> np.ndarray:
    """The text's bytes with room for the context of its first and last anchor."""
    data = np.full(len(text) + BEFORE + LENGTH, BEYOND, np.uint8)
    data[BEFORE : BEFORE + len(text)] = np.frombuffer(text, np.uint8)
    return data


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors, with a hash of each anchor's gram and of its context.

    Which grams are anchors depends on nothing but the LENGTH bytes around
    them, so equal passages have equal anchors.
    """
    if len(text) < LENGTH:
        none = np.empty(0, np.uint64)
        return none.astype(np.int64), none, none
    grams, reach = _BYTE[padded(text)], 1
    while reach < GRAM:
        grams = grams[:-reach] * np.uint64(pow(_BASE, reach, 2**64)) + grams[reach:]
        reach *= 2
    inside = mixed(grams[BEFORE : BEFORE + len(text) - GRAM + 1])
    lowest = _sliding(inside, SPREAD, np.minimum)
    edge = np.zeros(SPREAD - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), SPREAD, np.maximum) == inside)
    context = np.zeros(len(at), np.uint64)
    for offset in (*range(0, CONTEXT - GRAM, GRAM), CONTEXT - GRAM):
        context = mixed(context + grams[at + offset])
    return at, inside[at], context


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in the order of their first ``depth`` bytes, and what each shares with the one before it.

    Prefix doubling from eight bytes on; ``depth`` is a power of two times
    eight. Shared lengths stop at ``depth``.
    """
    count = len(data)
    tail = np.concatenate((data, np.zeros(depth, np.uint8)))
    key = np.zeros(count, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | tail[k : k + count]
    levels, reach = [(1, key >> np.uint64(56)), (2, key >> np.uint64(48)), (4, key >> np.uint64(32))], 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
        levels.append((reach, rank))
        if reach == depth:
            break
        beyond = np.concatenate((rank[reach:], np.zeros(min(reach, count), np.int64)))[:count]
        key = (rank.astype(np.uint64) << np.uint64(32)) | beyond.astype(np.uint64)
        reach *= 2
    shared = np.zeros(count, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for reach, rank in reversed(levels):
        same = (left < count) & (right < count)
        same[same] = rank[left[same]] == rank[right[same]]
        shared[1:] += reach * same
        left += reach * same
        right += reach * same
    return order, np.minimum(shared, depth)


def maximal_repeats(contexts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Maximal repeats of at least LENGTH bytes among equally long contexts, as (length, all its places).

    A place is context * WIDTH + offset. An interval of the suffix array
    whose suffixes share a prefix is a repeat; it is maximal where the bytes
    before its places differ, otherwise the longer repeat one byte to the left
    stands for it.
    """
    data = np.pad(contexts, ((0, 0), (0, 1)), constant_values=BREAK).reshape(-1)
    order, shared = suffix_array(data, DEPTH)
    offset = order % WIDTH
    # Passages lie within one context and within one text.
    starts = np.flatnonzero(offset <= BEFORE)
    if not len(starts):
        return []
    shared = np.minimum.reduceat(shared[: starts[-1] + 1], np.concatenate(([0], starts[:-1] + 1)))
    places = order[starts]
    first = np.flatnonzero(np.concatenate(([True], shared[1:] < LENGTH)))
    size = np.diff(np.concatenate((first, [len(places)])))
    run_of = np.zeros(len(data), np.int64)
    run_of[places] = np.repeat(np.arange(len(first)), size)
    # The start of a text or of a context differs from every other byte before a passage.
    left = data[places - 1].astype(np.int64)
    left = np.where((places % WIDTH > 0) & (left != BEYOND), left, -1 - np.arange(len(places)))
    one_left = (np.maximum.reduceat(left, first) == np.minimum.reduceat(left, first)) & (left[first] >= 0)
    same_run = one_left & (size[run_of[np.maximum(places[first] - 1, 0)]] == size)
    head = places[first]
    beyond = np.concatenate(([0], np.cumsum(data == BEYOND)))
    inside = beyond[head + LENGTH] == beyond[head]
    found = []
    for run in np.flatnonzero((size > 1) & ~same_run & inside):
        low, high = int(first[run]), int(first[run] + size[run])
        found += _intervals(places[low:high], shared[low:high], left[low:high])
    return found


def _intervals(places: np.ndarray, shared: np.ndarray, left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Left-diverse intervals of one run of the suffix array, by a scan with a stack of open intervals."""
    found, stack = [], []
    heights = [*shared[1:].tolist(), 0]
    for at, height in enumerate(heights):
        start = at
        while stack and stack[-1][0] > height:
            length, start = stack.pop()
            if (left[start : at + 1] != left[start]).any() or left[start] < 0:
                found.append((length, places[start : at + 1]))
        if height and (not stack or stack[-1][0] < height):
            stack.append((height, start))
    return found
