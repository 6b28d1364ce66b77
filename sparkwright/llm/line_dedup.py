"""Removing blocks of lines that an earlier document already holds.

A block is a run of adjacent lines with at least ``MIN_WORDS`` words. The shortest blocks that begin
or end at each line cover every longer one, so a join of their hashes with the first document that
holds them finds each copied block, wherever it stands and however often it occurs. The work grows
with the number of lines, not with that of document pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.stored import small_side, stored
from sparkwright.llm.text_arrays import sequence_hashes

MIN_WORDS = 5  # words of the shortest block that counts as copied
DOCS_AT_ONCE = 500  # documents whose lines a task holds as arrays


def word_count(line: Column) -> Column:
    """Words of a line; where spaces are rare, two Chinese or Japanese characters or twelve bytes count as one.

    Twelve bytes are four characters of Thai, Lao, Khmer or Burmese.
    """
    spaced = F.regexp_count(line, F.lit(r"\S+"))
    unspaced = F.greatest(F.regexp_count(line, F.lit(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{2}")),
                          F.floor(F.octet_length(F.btrim(line, F.lit(" \t\r"))) / 12).cast("int"))
    return F.when((spaced == 0) | (spaced >= MIN_WORDS), spaced).otherwise(F.greatest(spaced, unspaced))


def shortest_blocks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the shortest blocks that begin or end at each line start and end, the end excluded.

    ``words`` has the positive word count of each line of several texts, ``first`` the first line of
    each text (n + 1 entries). No block reaches over two texts.
    """
    line, total = np.arange(len(words)), np.r_[0, np.cumsum(words, dtype=np.int64)]
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = np.searchsorted(total, total[:-1] + MIN_WORDS)
    start = np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1
    onward = end <= first[row + 1]
    back = (start >= first[row]) & (end[start] != line + 1)  # others are among those that begin at a line
    return np.r_[line[onward], start[back]], np.r_[end[onward], line[back] + 1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, hash, key, start, end`` of the shortest blocks; blank lines belong to the line before them."""
    for whole in batches:
        for at in range(0, whole.num_rows, DOCS_AT_ONCE):
            batch = whole.slice(at, DOCS_AT_ONCE)
            n = batch.column("words").value_lengths().to_numpy()
            words = batch.column("words").flatten().to_numpy()
            filled, begin = np.flatnonzero(words), np.r_[0, np.cumsum(n, dtype=np.int64)]
            first = np.searchsorted(filled, begin)
            a, b = shortest_blocks(words[filled], first)
            row = np.searchsorted(begin, filled[a], "right") - 1
            start = np.where(a == first[row], 0, filled[a] - begin[row])
            end = np.where(b == first[row + 1], n[row], np.r_[filled, 0][b] - begin[row])
            key = sequence_hashes(batch.column("hashes").flatten().to_numpy().view(np.uint64)[filled], a, b).view(np.int64)
            yield pa.record_batch([*[batch.column(c).take(pa.array(row)) for c in ("id", "hash")], pa.array(key),
                                   pa.array(start, pa.int32()), pa.array(end, pa.int32())], names=["id", "hash", "key", "start", "end"])


def remove_copied_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the blocks of lines an earlier document holds, and ``n_lines``, ``n_removed``.

    Earlier means a smaller id; documents without an id come last. Lines are compared without the
    white space around them, and blocks without their blank lines, which go with the line before
    them. Of the lines that several documents share, the first document always keeps its own.
    Repeats within a document stay. A text of which nothing is left is empty; null texts stay null
    and have no line. Rows that repeat word for word under the same id are treated alike. Columns
    named ``n_lines`` or ``n_removed`` are replaced, all others stay.
    """
    docs = docs.drop("n_lines", "n_removed")
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    lines = docs.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.xxhash64(F.col(id), F.col(text)).alias("hash"), split.alias("lines"))
    hashed = lines.select("id", "hash", F.transform("lines", lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\r")))).alias("hashes"),
                          F.transform("lines", word_count).alias("words"))
    kind = docs.schema[id].dataType.simpleString()
    blocks = stored(hashed.mapInArrow(_blocks, f"id {kind}, hash long, key long, start int, end int"))
    owners = stored(blocks.groupBy("key").agg(F.min(F.struct(F.col("id").isNull(), "id", "hash")).alias("owner"), F.min("hash").alias("low"),
                                              F.max("hash").alias("high")).where("low < high").select("key", F.col("owner.hash").alias("owner")))
    copied = (blocks.join(small_side(owners), "key").where("hash <> owner").groupBy("hash")
              .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))).alias("_removed")))

    @F.arrow_udf("string")
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        changed = removed.is_valid()
        left = []
        for content, gone in zip(texts.filter(changed).to_pylist(), removed.filter(changed)):
            gone = set(gone.as_py())
            left.append("\n".join(x for i, x in enumerate(content.split("\n")) if i not in gone))
        return pc.replace_with_mask(texts, changed, pa.array(left, texts.type))

    rows = docs.withColumn("_key", F.xxhash64(F.col(id), F.col(text))).join(copied.withColumnRenamed("hash", "_key"), "_key", "left")
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(split)).cast("long")
    return rows.select(*[without(F.col(text), F.col("_removed")).alias(text) if c == text else F.col(c) for c in docs.columns],
                       n_lines.alias("n_lines"), F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"))
