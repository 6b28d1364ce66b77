"""Pairs of sets that may be similar, found by two walks down a tree of bitmaps.

Every set sets one bit per element in a bitmap. A node of the tree holds the bits that any of its
sets has, the bits that all of them have, and their least and greatest size. Bits that all sets on
one side have and none on the other has are elements not shared, which bounds the overlap of every
pair below two nodes at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITMAP_WORDS = 32  # of 64 bits each
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 12


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Bitmap of a set given as well-mixed 64-bit hashes."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[(hashes >> np.uint64(64 - 11)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


class Level(NamedTuple):
    """Nodes of one height: bits of any and of all sets below, sizes, and their group or -1 if mixed."""

    any: np.ndarray
    all: np.ndarray
    least: np.ndarray
    most: np.ndarray
    group: np.ndarray


def build(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[Level]:
    """Levels from the leaves up; leaves should be sorted so that similar sets lie together."""
    levels = [Level(bitmaps, bitmaps, sizes, sizes, groups)]
    while len(levels[-1].least) > 1:
        low, at = levels[-1], np.arange(0, len(levels[-1].least), FAN_OUT)
        first, last = np.minimum.reduceat(low.group, at), np.maximum.reduceat(low.group, at)
        levels.append(Level(np.bitwise_or.reduceat(low.any, at), np.bitwise_and.reduceat(low.all, at),
                            np.minimum.reduceat(low.least, at), np.maximum.reduceat(low.most, at), np.where(first == last, first, -1)))
    return levels


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these bitmaps, row by row, may reach the similarity; ``sizes`` are both sizes summed."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * sizes


def possible_pairs(bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """All pairs (i < j) of different groups whose Jaccard similarity may reach ``percent``."""
    if not len(sizes):
        return np.zeros((0, 2), np.int64)
    levels = build(bitmaps, sizes, groups)
    found, waiting = [], [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while waiting:
        height, pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            waiting += [(height, pairs[k:k + PAIRS_AT_ONCE]) for k in range(0, len(pairs), PAIRS_AT_ONCE)]
            continue
        level, (i, j) = levels[height], pairs.T
        apart = (np.bitwise_count(level.all[i] & ~level.any[j]).sum(axis=1, dtype=np.int64)
                 + np.bitwise_count(level.all[j] & ~level.any[i]).sum(axis=1, dtype=np.int64))
        # At similarity p, the elements not shared are at most (1 - p) / (1 + p) of both sizes.
        near = (100 + percent) * apart <= (100 - percent) * (level.most[i] + level.most[j])
        near &= (100 * level.most[i] >= percent * level.least[j]) & (100 * level.most[j] >= percent * level.least[i])
        near &= (level.group[i] < 0) | (level.group[i] != level.group[j])
        i, j = i[near], j[near]
        if height == 0:
            found.append(np.stack([i, j], axis=1)[i < j])
            continue
        step = np.arange(FAN_OUT)
        a = np.repeat(i[:, None] * FAN_OUT + step, FAN_OUT, axis=1).ravel()
        b = np.tile(j[:, None] * FAN_OUT + step, (1, FAN_OUT)).ravel()
        inside = (a < len(levels[height - 1].least)) & (b < len(levels[height - 1].least)) & (a <= b)
        waiting.append((height - 1, np.stack([a[inside], b[inside]], axis=1)))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)
