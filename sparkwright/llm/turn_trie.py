"""Nodes of a prefix trie from matrices with one row per conversation and one column per turn.

Rows are sorted, so those below a node stand together. A node starts where its column, or any column
before it, differs from the row above; sums between such starts give the figures of all nodes at once.

A matrix holds one range of all sorted rows. Nodes on the path of its first or last row may go on in the
neighbouring ranges; they stay open, and each of the two paths is handed on as a *strand*: a row whose cells
hold what is known of the open nodes so far. The strands of all ranges form a matrix again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# What is added up for the nodes on a row's path: members, the bytes of the last text, and of the nodes
# below that are complete: children, leaves, and saved bytes.
MEMBERS, LEAST, SIZE, CHILDREN, LEAVES, SAVED = range(6)
NO_ID = np.iinfo(np.int64).max


class Rows(NamedTuple):
    """``turns`` (row, turn, 2 halves of an id; 0 pads), ``lengths`` in turns, and ``cells`` (6, row, depth)."""

    turns: np.ndarray
    lengths: np.ndarray
    cells: np.ndarray


def pad(turns: list[np.ndarray], cells: list[np.ndarray]) -> Rows:
    """Rows of any length as one matrix."""
    lengths = np.array([len(t) for t in turns], np.int64)
    depth = int(lengths.max(initial=0))
    inside = np.arange(depth) < lengths[:, None]
    padded = np.zeros((len(turns), depth, 2), np.uint64)
    padded[inside] = np.concatenate(turns) if depth else np.zeros((0, 2), np.uint64)
    whole = np.zeros((6, len(turns), depth + 1), np.int64)
    whole[LEAST] = NO_ID
    whole[:, np.arange(depth + 1) <= lengths[:, None]] = np.concatenate(cells, axis=1)
    return Rows(padded, lengths, whole)


def conversation_cells(conv_id: int, sizes: np.ndarray) -> np.ndarray:
    """Cells of a single conversation whose turns have texts of ``sizes`` bytes."""
    cells = np.zeros((6, len(sizes) + 1), np.int64)
    cells[MEMBERS], cells[LEAST], cells[SIZE, 1:] = 1, conv_id, sizes
    return cells


class Trie:
    """All nodes of sorted ``rows``, as parallel arrays; ``node[depth, row]`` tells the node at each cell."""

    def __init__(self, rows: Rows, closed: bool):
        by_turn = rows.turns.reshape(len(rows.lengths), -1).T[::-1]
        self.order = np.lexsort([rows.cells[LEAST, :, 0], *by_turn])
        turns, self.lengths, cells = rows.turns[self.order], rows.lengths[self.order], rows.cells[:, self.order]
        n, width = cells.shape[1:]
        new = np.ones((n, width), bool)
        new[1:, 0] = False
        new[1:, 1:] = np.logical_or.accumulate((turns[1:] != turns[:-1]).any(axis=2), axis=1)
        start = np.flatnonzero(new.T)  # column by column, so that one pass of reduceat serves every depth
        self.node = (np.cumsum(new.T) - 1).reshape(width, n)
        self.depth, self.row = start // n, start % n
        end = np.minimum(np.r_[start[1:], width * n], (self.depth + 1) * n) - self.depth * n
        self.real = self.depth <= self.lengths[self.row]
        self.open = self.real & ((self.row == 0) | (end == n)) & (not closed)

        def total(cell: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
            return how.reduceat(np.ascontiguousarray(cell.T).ravel(), start)

        def with_nodes(cell: np.ndarray, values: np.ndarray, up: int = 0) -> np.ndarray:
            out = cell.copy()
            at = self.real & ~self.open & (self.depth >= up)
            out[self.row[at], self.depth[at] - up] += values[at]
            return out

        self.members, self.least = total(cells[MEMBERS]), total(cells[LEAST], np.minimum)
        self.size = total(cells[SIZE], np.maximum)
        self.children = total(with_nodes(cells[CHILDREN], np.ones(len(start), np.int64), up=1))
        below = [with_nodes(cells[LEAVES], (self.children == 0).astype(np.int64)), with_nodes(cells[SAVED], (self.members - 1) * self.size)]
        # Everything at or below a node lies in its rows, at its depth or deeper.
        self.leaves, self.saved = (total(np.cumsum(b[:, ::-1], axis=1)[:, ::-1]) for b in below)

    def parents(self, nodes: np.ndarray) -> np.ndarray:
        """Parents of ``nodes`` other than the root."""
        return self.node[self.depth[nodes] - 1, self.row[nodes]]

    def strands(self) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """The first and the last row with the cells of their open nodes, and which of the two each node belongs to.

        A node on both paths belongs to the first strand.
        """
        owner = np.full(len(self.row), -1)
        paths = [self.node[:self.lengths[row] + 1, row] for row in (0, len(self.lengths) - 1)]
        for side in (1, 0):
            owner[paths[side]] = side
        # What is complete below a node's open children is handed on with those.
        direct = np.stack([self.leaves, self.saved])
        inner = direct.copy()
        opened = np.flatnonzero(self.open & (self.depth > 0))
        np.subtract.at(inner, (slice(None), self.parents(opened)), direct[:, opened])
        out = []
        for side, path in enumerate(paths if (owner == 1).any() else paths[:1]):
            cells = np.stack([self.members[path], self.least[path], self.size[path], self.children[path], *inner[:, path]])
            cells[:, owner[path] != side] = 0
            cells[LEAST, owner[path] != side] = NO_ID
            out.append((0 if side == 0 else len(self.lengths) - 1, cells))
        return out, owner
