"""Counting quotient filters: compact sets of 64-bit fingerprints with how often each was added.

A fingerprint is cut into a quotient, its upper bits, and a remainder. Only remainders are stored, in
order; one bit per quotient says whether it has any, one bit per remainder whether it is the last of
its quotient. Both parts can be put together again, so filters merge without loss, whatever their sizes.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HEADER = np.dtype([("bits", "<u1"), ("fixed", "<u1"), ("slots", "<u8"), ("counted", "<u8")])


def encode(fingerprints: np.ndarray, counts: np.ndarray, fixed: int = 0) -> bytes:
    """Filter of ascending distinct ``fingerprints`` whose upper ``fixed`` bits are all zero."""
    n = len(fingerprints)
    bits = max(int(n - 1).bit_length(), 3) if n else 3
    low = np.uint64(64 - fixed - bits)
    quotients = (fingerprints >> low).astype(np.int64)
    last = np.ones(n, bool)
    last[:-1] = quotients[1:] != quotients[:-1]
    occupied = np.zeros(1 << bits, bool)
    occupied[quotients] = True
    remainders = (fingerprints & ((np.uint64(1) << low) - np.uint64(1))).astype("<u8")
    width = (int(low) + 7) // 8
    many = counts > 1
    header = np.array([(bits, fixed, n, many.sum())], HEADER)
    parts = [header, np.packbits(occupied), np.packbits(last), np.packbits(many), counts[many].astype("<u8"),
             np.ascontiguousarray(remainders.view(np.uint8).reshape(n, 8)[:, :width])]
    return b"".join(p.tobytes() for p in parts)


def decode(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ascending fingerprints of a filter and their counts."""
    bits, fixed, n, counted = (int(x) for x in np.frombuffer(data, HEADER, 1)[0])
    at = HEADER.itemsize

    def take(count: int, kind: type | str = np.uint8) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    occupied = np.flatnonzero(np.unpackbits(take((1 << bits) // 8)))
    last = np.unpackbits(take((n + 7) // 8), count=n)
    many = np.unpackbits(take((n + 7) // 8), count=n).astype(bool)
    counts = np.ones(n, np.int64)
    counts[many] = take(counted, "<u8")
    low = 64 - fixed - bits
    width = (low + 7) // 8
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :width] = take(n * width).reshape(n, width)
    quotients = occupied[np.cumsum(last) - last].astype(np.uint64)
    return (quotients << np.uint64(low)) | remainders.view("<u8").ravel(), counts


def merge(filters: Iterable[bytes], fixed: int = 0) -> bytes:
    """One filter with the fingerprints of all ``filters`` and their counts added up."""
    found = [decode(f) for f in filters]
    fingerprints = np.concatenate([f for f, _ in found])
    order = np.argsort(fingerprints, kind="stable")  # runs that are in order already merge in linear time
    fingerprints, counts = fingerprints[order], np.concatenate([c for _, c in found])[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][:len(fingerprints)])
    return encode(fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts, fixed)
