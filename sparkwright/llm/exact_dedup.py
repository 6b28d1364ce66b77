"""Exact copies of texts, found with counting quotient filters.

Every task adds the fingerprints of its texts to small filters, one for each range of fingerprints.
The filters of a range merge into one without loss. Only texts whose fingerprint was added more than
once are then compared byte by byte; all others are settled without moving their text.

The merged filters are a table of their own: kept beside a corpus, they merge with those of a later
delivery, which tells whether it repeats anything without reading the corpus again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm import quotient_filter
from sparkwright.llm.spread_joins import join_groups, keep_possible
from sparkwright.llm.stored import stored

RANGE_BITS = 10  # 1024 ranges; one task merges a range, some 25 million fingerprints of 25 billion texts
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, " "), F.lit(""))


def fingerprint_filters(fingerprints: DataFrame) -> DataFrame:
    """``range, filter``: counting filters of the 64-bit column ``fingerprint``, several for each range."""
    low = np.uint64(64 - RANGE_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.asarray(b.column(0)).view(np.uint64) for b in batches]
        found, counts = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
        ranges = (found >> low).astype(np.int64)
        inside = found & ((np.uint64(1) << low) - np.uint64(1))
        first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]][:len(ranges)])
        filters = [quotient_filter.encode(inside[a:b], counts[a:b], RANGE_BITS) for a, b in zip(first, [*first[1:], len(found)])]
        yield pa.record_batch([pa.array(ranges[first], pa.int64()), pa.array(filters, pa.binary())], names=["range", "filter"])

    return fingerprints.select("fingerprint").where("fingerprint is not null").mapInArrow(build, "range long, filter binary")


def merge_filters(filters: DataFrame) -> DataFrame:
    """``range, filter`` with one filter for each range, which counts what all of ``filters`` count."""
    def merged(part: pa.Table) -> pa.Table:
        whole = quotient_filter.merge((f.as_py() for f in part.column("filter")), RANGE_BITS)
        return pa.table({"range": part.column("range").slice(0, 1), "filter": pa.array([whole], pa.binary())})

    return filters.groupBy("range").applyInArrow(merged, "range long, filter binary")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """``fingerprint, count`` of those that merged ``filters`` count more than once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data in zip(batch.column("range").to_pylist(), batch.column("filter")):
                found, counts = quotient_filter.decode(data.as_py())
                found = (found | (np.uint64(at) << np.uint64(64 - RANGE_BITS)))[counts > 1]
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts[counts > 1])], names=["fingerprint", "count"])

    return filters.mapInArrow(read, "fingerprint long, count long")


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they are the same bytes once each run of ASCII white space is one space; null
    equals an empty text. Of equal texts the smallest id stays. Rows that share both id and text count
    one by one in ``group_size`` and are all marked alike. A row without an id stays only if no row of
    its group has one; ``keep_id`` is null then. Other columns are not read.
    """
    texts = docs.select(F.col(id).alias("id"), normal_text(F.col(text)).alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(merge_filters(fingerprint_filters(texts))))
    # Grouping by the text itself compares whole texts; each task sends a text once, however many copies it has.
    copies = (keep_possible(texts, repeated, "fingerprint").groupBy("text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    hashed = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    placed = join_groups(hashed, stored(copies), "text_sha256", "group_size", "id")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return placed.select(F.col("id").alias(id), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
