"""Removing long passages that occur more than once, by comparing windows grouped by their least hash.

Every ``K`` consecutive words are called an edge. Of the edges in a window, the one of least
hash stands for it, and neighbouring windows with the same one form a path. Paths that read alike
wherever their edge occurs are compared by one hash as a whole, in a join that
sees a tenth of all positions. Only where an edge lies on different paths are single windows
compared. Positions carried along lead back to the words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.stored import small_side, stored
from sparkwright.llm.text_arrays import hash_words, in_pieces, sequence_hashes, shingles

K = 12


def window_paths(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Paths of all texts: text, first window's start, number of windows, edge hash, path hash.

    Starts count from the beginning of ``hashes``; each window of a text lies on exactly one path.
    """
    k = min(K, window)
    edges, begin = shingles(hashes, first, k)
    run = window - k + 1
    if len(edges) < run:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    least = np.lib.stride_tricks.sliding_window_view(edges, run).argmin(axis=1) + np.arange(len(edges) - run + 1)
    count = np.maximum(np.diff(begin) - run + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + begin[:-1][text]
    edge = least[at]
    new = np.flatnonzero(np.r_[True, (edge[1:] != edge[:-1]) | (text[1:] != text[:-1])][:len(edge)])
    text, size, edge, at = text[new], np.diff(np.r_[new, len(at)]), edges[edge[new]], at[new]
    start = at - begin[:-1][text] + first[:-1][text]
    return text, start, size, edge, sequence_hashes(hashes, start, start + size + window - 1)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``key, start, size``: runs of windows of ``docs (key, text)`` whose words occur elsewhere too."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text"):
            words = hash_words(piece.column("text"))
            text, start, size, edge, path = window_paths(words.hash, words.first, window)
            yield pa.record_batch([piece.column("key").take(pa.array(text)), pa.array((start - words.first[text]).astype(np.int32)),
                                   pa.array(size.astype(np.int32)), pa.array(edge.view(np.int64)), pa.array(path.view(np.int64))],
                                  names=["key", "start", "size", "edge", "path"])

    found = stored(docs.mapInArrow(paths, "key long, start int, size int, edge long, path long"))
    alike = found.groupBy("edge", "path").agg(F.count("*").alias("times"), F.min(F.struct("key", "start")).alias("one"))
    alike = stored(alike)
    branching = alike.groupBy("edge").agg(F.count("*").alias("paths")).where("paths > 1")
    told = alike.join(branching, "edge", "left").select("path", "one", (F.col("times") > 1).alias("whole"), F.col("paths").isNotNull().alias("branches"))
    told = told.where("whole or branches")
    placed = stored(found.select("key", "start", "size", "path").join(told, "path")
                    .select("key", "start", "size", "whole", "branches", (F.struct("key", "start") == F.col("one")).alias("first")))

    # Where paths branch, each distinct one is read again, window by window.
    read = (placed.where("branches and first").groupBy("key").agg(F.collect_list(F.struct("start", "size", "whole")).alias("runs")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text"):
            words = hash_words(piece.column("text"))
            runs, of = piece.column("runs").flatten(), np.repeat(np.arange(piece.num_rows), piece.column("runs").value_lengths())
            start, size = (np.asarray(runs.field(n), np.int64) for n in ("start", "size"))
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            row = np.repeat(of, size)
            begin = at + words.first[row]
            yield pa.record_batch([piece.column("key").take(pa.array(row)), pa.array(at.astype(np.int32)),
                                   pa.array(sequence_hashes(words.hash, begin, begin + window).view(np.int64)),
                                   runs.field("whole").take(pa.array(np.repeat(np.arange(len(size)), size)))],
                                  names=["key", "start", "words", "whole"])

    read = stored(read)
    single = stored(with_text(docs, read).mapInArrow(windows, "key long, start int, words long, whole boolean"))
    again = single.groupBy("words").agg(F.count("*").alias("times")).where("times > 1").select("words")
    parts = single.where("not whole").join(again, "words").select("key", "start", F.lit(1).alias("size"))
    return placed.where("whole").select("key", "start", "size").union(parts)


def with_text(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """``lists``, a stored table with one row per key, joined with the texts of its documents only."""
    return docs.join(small_side(lists.select("key")), "key", "left_semi").dropDuplicates(["key"]).join(lists, "key")


def remove_repeated_passages(docs: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of passages that occur elsewhere, in it or in another one.

    Returns ``id, n_words, n_removed, kept_sha256`` and ``runs``, the removed stretches as pairs of
    word positions (start, end). Words are runs of characters other than ASCII white space, and a
    word goes if any ``window`` consecutive words around it start at two places or more; this is
    judged on the texts as given, so all copies of a passage go. ``kept_sha256`` is the SHA-256 of
    the kept words joined by single spaces. A null or empty text has no words. Every row gives a row,
    and a repeated row counts as another place.
    """
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(id), F.col(text)).alias("key"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text"):
            words = [(t or "").encode("utf-8", "surrogatepass").split() for t in piece.column("text").to_pylist()]
            yield pa.record_batch([piece.column("id"), piece.column("key"), pa.array(map(len, words), pa.int64()),
                                   pa.array(hashlib.sha256(b" ".join(w)).hexdigest() for w in words)], names=["id", "key", "n_words", "sha"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text"):
            rows = []
            for content, runs in zip(piece.column("text").to_pylist(), piece.column("runs")):
                words = content.encode("utf-8", "surrogatepass").split()
                edge = np.zeros(len(words) + 1, np.int64)
                start, size = (np.asarray(runs.values.field(n), np.int64) for n in ("start", "size"))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + size + window - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                bounds = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest(), [dict(start=a, end=b) for a, b in bounds.tolist()]))
            yield pa.record_batch([piece.column("key"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                                   pa.array([r[2] for r in rows], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                  names=["key", "n_removed", "kept", "runs"])

    runs = repeated_windows(keyed.select("key", "text"), window)
    lists = stored(runs.groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    changed = with_text(keyed.select("key", "text"), lists).mapInArrow(
        cut, "key long, n_removed long, kept string, runs array<struct<start int, end int>>")
    measured = keyed.mapInArrow(measure, f"id {docs.schema[id].dataType.simpleString()}, key long, n_words long, sha string")
    return (measured.join(changed, "key", "left")
            .select(F.col("id").alias(id), "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("kept", "sha").alias("kept_sha256"), "runs"))
