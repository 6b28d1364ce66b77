"""Words of many texts as numpy arrays, hashed without building a string for any of them.

A short word's hash is a polynomial of its bytes, so the hashes of all words come from one running sum
over the text. Polynomials modulo a power of two confuse some long patterns, so longer words are hashed one
by one. Hashes of ``k`` consecutive words come from a running sum over word hashes alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_WORD = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

SHORT = 32  # bytes of a range that a polynomial keeps apart from all others of its length
SCAN_BYTES = 1 << 20  # bytes hashed at a time, few enough for the processor's cache
TOGETHER_BYTES = 2 << 20  # bytes of texts whose words are held at the same time

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least n, modulo 2^64."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n + 1, SCAN_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a batch: byte ranges in ``data``, hashes, and each text's first word (n + 1 entries)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ranges ascend, and no range reaches past the next scan's first one."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + SCAN_BYTES, side="right")))
        part = data[low:end[at:to].max()]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power(_BASE, len(part))[:len(part)], out=total[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((total[b] - total[a]) * _power(_INVERSE, len(part))[a])
        at = to
    for i in np.flatnonzero(end - start > SHORT):
        out[i] = int.from_bytes(blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """All words of ``texts``: the longest runs of bytes outside ``separators``; null has none.

    ``lower`` folds A-Z to a-z first.
    """
    data, offsets = _buffers(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edge = inside[1:] != inside[:-1]
    # A word ends where its text ends, even if the next text starts with a word.
    joint = offsets[1:-1]
    joint = np.unique(joint[inside[joint] & inside[joint + 1]])
    bounds = np.flatnonzero(edge)
    if len(joint):
        bounds = np.sort(np.concatenate([bounds, joint, joint]))
    start, end = bounds[0::2], bounds[1::2]
    return Words(data, start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the word sequence from ``start`` to ``end`` (exclusive), for each pair of them."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes))[:len(hashes)], out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, len(hashes))[start] + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, k: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of one text, and where each text's begin (n + 1 entries).

    With ``whole_if_short``, a text of fewer words, but not none, counts as a single shingle.
    """
    n = np.diff(first)
    count = np.maximum(n - k + 1, 0)
    if whole_if_short:
        count = np.where((n > 0) & (n < k), 1, count)
    begin = np.zeros(len(n) + 1, np.int64)
    np.cumsum(count, out=begin[1:])
    a = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    b = a + np.repeat(np.minimum(n, k), count)
    return sequence_hashes(hashes, a, b), begin


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = TOGETHER_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece hold about ``size`` bytes, or are a single text."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(length) // size
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
