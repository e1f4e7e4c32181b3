"""64-bit hashes of many substrings of one text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_CHUNK = 1 << 19


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2 to the 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` for ascending ``starts`` and ``ends``, by a polynomial of the bytes.

    Works through the text in stretches, so that long texts need little memory.
    """
    found = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), _CHUNK):
        first, last = starts[low:low + _CHUNK], ends[low:low + _CHUNK]
        part = data[first[0]:last[-1]]
        size = 1 << max(16, int(len(part)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:len(part)], out=sums[1:])
        found[low:low + _CHUNK] = mixed((sums[last - first[0]] - sums[first - first[0]]) * down[first - first[0]])
    return found
