"""Vector search against brute force, with vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm.vector_search import nearest_vectors


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(draw.normal(size=(600, 16)))]
    rows[50:53] = [(50, rows[49][1], "kept"), (51, rows[49][1], "kept"), (52, [x * 1e200 for x in rows[49][1]], "kept")]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    table = spark.createDataFrame(rows + [(600 + i * 10, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, id string")
    unit = np.array([r[1] for r in rows])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert len(found) == 60 * 5
    for r in found:
        others = np.delete(np.arange(600), r.query_id)
        cosine = unit[others] @ unit[r.query_id]
        assert abs(np.sort(cosine)[-r["rank"]] - r.score) < 1e-12


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r["rank"]) for r in nearest_vectors(few, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [(2, 1), (1, 2)]
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0, 5).count() == 0
    assert nearest_vectors(few, F.lit(False), 5).count() == 0


def test_recall_on_many_vectors_with_a_frequent_one(spark):
    draw = np.random.default_rng(2)
    unit = draw.normal(size=(12_000, 48))
    unit[4000:8000] = unit[3]  # a third of all rows are copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for query, got in found.items():
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        hits += len(set(np.lexsort([np.arange(len(cosine)), -cosine])[:5].tolist()) & set(got.values()))
    assert sorted(found) == list(range(0, 12_000, 50)) and hits >= 0.99 * 5 * len(found)
    assert [found[5000][i] for i in range(1, 6)] == [3, 4000, 4001, 4002, 4003]
