"""Suffix sorting in two stages, in whole-array steps."""

from __future__ import annotations

import numpy as np


def leading_words(data: np.ndarray) -> np.ndarray:
    """For each position, its eight bytes from there on as one big-endian integer (zeros after the end)."""
    word = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    return word[:len(data)]


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position sorts before the one at the next; false at the end."""
    change = np.flatnonzero(data[1:] != data[:-1])
    place = np.searchsorted(change, np.arange(len(data)))
    inside = place < len(change)
    at = change[place[inside]]
    smaller = np.zeros(len(data), bool)
    smaller[inside] = data[at] < data[at + 1]
    return smaller


def sort_directly(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of their first ``depth`` bytes; only ties are looked at further."""
    order, group = positions, np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    for skip in range(0, depth, 8):
        at = order[active] + skip
        key = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], np.uint64(0))
        rank = np.lexsort((key, group[active]))
        order[active], key, old = order[active][rank], key[rank], group[active]
        new = np.append(True, (key[1:] != key[:-1]) | (old[1:] != old[:-1]))[:len(active)]
        group[active] = active[np.flatnonzero(new)][np.cumsum(new) - 1] if len(active) else 0
        single = new & np.append(new[1:], True)[:len(active)]
        active = active[~single]
        if not len(active):
            break
    return order


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions (a mask) in the order of their suffixes, exact for the first ``depth`` bytes.

    Stage one sorts only suffixes that are smaller than their successors.  Each
    other suffix is its first byte and a successor that sorts before it, so
    stage two finds its place by scanning the buckets of first bytes in
    ascending order: the suffixes of a finished bucket put their predecessors
    next in line in the buckets of those predecessors.
    """
    if not wanted.any():
        return np.empty(0, np.int64)
    direct = smaller_than_next(data)
    # Each wanted suffix needs its successors up to the first that is sorted directly.
    index = np.arange(len(data))
    last_wanted = np.maximum.accumulate(np.where(wanted, index, -1))
    last_direct = np.append(-1, np.maximum.accumulate(np.where(direct, index, -1))[:-1])
    needed = wanted | ((last_wanted >= 0) & (last_direct < last_wanted))
    sorted_first = sort_directly(leading_words(data), np.flatnonzero(needed & direct), depth)
    borders = np.searchsorted(data[sorted_first], np.arange(257))
    induced = needed & ~direct
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))
    result = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[induced[before] & (data[before] == byte)]
        bucket.append(sorted_first[borders[byte]:borders[byte + 1]])
        done = np.concatenate(bucket)
        result.append(done)
        before = done[done > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[data[part[0]]].append(part)
    order = np.concatenate(result)
    return order[wanted[order]]


def shares_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has its first ``length`` bytes in common with the one before it."""
    same = np.ones(max(0, len(order) - 1), bool)
    for skip in range(0, length, 8):
        drop = np.uint64(8 * max(0, skip + 8 - length))
        here = np.flatnonzero(same)
        same[here] = (words[order[here] + skip] >> drop) == (words[order[here + 1] + skip] >> drop)
    return np.append(False, same)[:len(order)]
