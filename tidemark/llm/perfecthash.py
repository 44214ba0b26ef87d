"""Minimal perfect hashing: number n distinct keys from 0 to n - 1 with a few bits for each.

A key's hash chooses a bit in the first level. Keys that are alone on their bit
keep it; the others go on to the next level. A key's number is the count of bits
set before its own.
"""

from __future__ import annotations

import numpy as np

from .textblocks import mix

#: Bits of a level for each key that reaches it.
ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """The levels for distinct integer ``keys``."""
    levels: list[bytes] = []
    while len(keys):
        size = -(-ROOM * len(keys) // 8) * 8
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[places]]
    return levels


class PerfectHash:
    def __init__(self, levels: list[bytes]):
        bits = [np.unpackbits(np.frombuffer(level, np.uint8)) for level in levels]
        self.levels, first = [], 0
        for level in bits:
            self.levels.append(np.where(level, np.cumsum(level, dtype=np.int32) - 1 + first, -1).astype(np.int32))
            first += int(level.sum())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for one that was not built in."""
        found = np.full(len(keys), -1, np.int32)
        open_keys = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            found[open_keys] = level[_places(keys[open_keys], k, len(level))]
            open_keys = open_keys[found[open_keys] < 0]
        return found
