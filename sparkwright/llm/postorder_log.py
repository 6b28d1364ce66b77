"""Hash trees written as logs: every node stands where a builder completes it, after its children.

The place of a node follows from the sizes of the subtrees before it, so siblings are found by a
formula and neither pointers nor levels are stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np

FAN_OUT = 8
DIGEST = 32  # bytes


def tree_height(n: int) -> int:
    """Levels above ``n`` leaves until a single node is left."""
    height = 0
    while n > 1:
        n, height = -(-n // FAN_OUT), height + 1
    return height


def node_places(level: int, nodes: np.ndarray, n: int, height: int) -> np.ndarray:
    """Places in the log of the given ``nodes`` of a ``level``, in a tree of ``n`` leaves."""
    end = np.minimum((nodes + 1) * FAN_OUT ** level, n)  # leaves read when the node is complete
    done = sum(-(-end // FAN_OUT ** j) for j in range(level + 1))
    return done + sum((end - 1) // FAN_OUT ** j for j in range(level + 1, height + 1)) - 1


def write_log(leaves: Sequence[str], height: int) -> bytes:
    """Log of the tree over hex digests; a parent is the SHA-256 of its children's hex digests."""
    n = len(leaves)
    levels = [list(leaves)]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(below), FAN_OUT)])
    log = np.zeros((sum(map(len, levels)), DIGEST), np.uint8)
    for level, digests in enumerate(levels):
        log[node_places(level, np.arange(len(digests)), n, height)] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, DIGEST)
    return log.tobytes()


def sibling_pairs(log: bytes, n: int, height: int) -> tuple[list[str], list[str], np.ndarray]:
    """Joined hex digests of the siblings before and after each node, and each leaf's nodes up to the root.

    The last value has a row per leaf and a column per level; it points into the two lists.
    """
    before, after, nodes = [], [], np.zeros((n, height), np.int64)
    for level in range(height):
        places = node_places(level, np.arange(-(-n // FAN_OUT ** level)), n, height)
        digests = [log[p * DIGEST:(p + 1) * DIGEST].hex() for p in places.tolist()]
        nodes[:, level] = len(before) + np.arange(n) // FAN_OUT ** level
        for i in range(0, len(digests), FAN_OUT):
            run = digests[i:i + FAN_OUT]
            before += ["".join(run[:j]) for j in range(len(run))]
            after += ["".join(run[j + 1:]) for j in range(len(run))]
    return before, after, nodes
