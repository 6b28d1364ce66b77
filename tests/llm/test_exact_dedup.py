"""Exact copies and counting filters against plain Python. All texts are made up."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import exact_dedup, quotient_filter, spread_joins

ODD = [None, "", " ", "  ", "\t\n", "a b", "a\t b", "a  b ", "a b ", "A b", "a b", "é 字 🎉", "long " * 300_000, "long  " * 300_000]


@pytest.mark.parametrize("n", [0, 1, 2, 9, 5000])
def test_filters_merge_without_loss(n):
    draw = np.random.default_rng(n)
    added = [draw.integers(0, 1 << 54, n, dtype=np.uint64) // np.uint64(1 << 40) for _ in range(3)]  # many repeat
    filters = [quotient_filter.encode(*np.unique(a, return_counts=True), fixed=10) for a in [*added, added[0]]]
    found, counts = quotient_filter.decode(quotient_filter.merge(filters, fixed=10))
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(np.concatenate([*added, added[0]]).tolist())


def test_copies_equal_brute_force(documents):
    texts = [*ODD, *["copied  everywhere"] * 400, *[f"text {i % 90}" for i in range(200)]]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    times = Counter(normal)
    expected = {i: (normal.index(t), times[t], normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)}
    found = exact_dedup.mark_copies(documents(texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(texts)


def test_copies_among_rows_without_id_or_with_the_same(spark):
    rows = [(None, "x"), (None, "x"), (None, "y"), (3, "y"), (3, "y"), (None, "alone")]
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (None, None, 2, True), (None, None, 2, True), (None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 1, True)], key=str)
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_later_delivery_is_compared_by_its_filters_alone(spark):
    first, second = (spark.range(a, b).select(F.xxhash64("id").alias("fingerprint")) for a, b in ((0, 1000), (990, 2000)))
    kept = exact_dedup.merge_filters(exact_dedup.fingerprint_filters(first))
    both = exact_dedup.merge_filters(kept.union(exact_dedup.fingerprint_filters(second)))
    repeated = {r.fingerprint for r in exact_dedup.repeated_fingerprints(both).collect()}
    assert repeated == {r.fingerprint for r in spark.range(990, 1000).select(F.xxhash64("id").alias("fingerprint")).collect()}


def test_bitmap_keeps_every_match_and_few_others(spark):
    hashes = spark.range(20_000).select("id", F.xxhash64("id").alias("h"))
    kept = {r.id for r in spread_joins.keep_possible(hashes, hashes.where("id < 500").select("h"), "h").select("id").collect()}
    assert set(range(500)) <= kept and len(kept) < 520


def test_groups_join_alike_whether_heavy_or_not(spark):
    groups = spark.createDataFrame([("all", 5000, "a"), *[(str(i), 1, "b") for i in range(3000)]], "key string, size long, value string")
    rows = spark.range(9000).select("id", F.when(F.col("id") < 5000, "all").when(F.col("id") < 8000, (F.col("id") - 5000).cast("string")).alias("key"))
    found = spread_joins.join_groups(rows, groups, "key", "size", "id").groupBy("value").count().collect()
    assert {r.value: r["count"] for r in found} == {"a": 5000, "b": 3000, None: 1000}
