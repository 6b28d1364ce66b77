"""Inputs at the limits: very long lines, equal values, one user or label only, restarts."""

import numpy as np
import pytest
from sparkwright.operators import clustering as km
from sparkwright.operators import silhouette
from sparkwright.sources.lines import _first_ids, read_text_lines, spread


def test_spread_honours_the_number_for_any_input(spark):
    assert spread(spark.range(100, numPartitions=16), 8).rdd.getNumPartitions() == 8
    assert spread(spark.range(100, numPartitions=3), None).rdd.getNumPartitions() == 3


def test_silhouette_is_null_for_equal_points(spark):
    rows = [(i, [0.1, 38.123456], i % 2) for i in range(6)]
    clustering = spark.createDataFrame(rows, "point_id long, features array<double>, cluster int")
    assert silhouette.exact_silhouette(clustering, 2).first().silhouette is None


def test_empty_label_leaves_other_clusters_scored(spark):
    rows = [(i, [float(i), 1.0], 0 if i < 3 else 1) for i in range(6)]
    clustering = spark.createDataFrame(rows, "point_id long, features array<double>, cluster int")
    scores = {r.cluster: r.silhouette for r in silhouette.silhouette_per_cluster(clustering, 3).collect()}
    assert scores[2] is None and scores[0] is not None and scores[1] is not None


@pytest.mark.parametrize("labels", [(-1, 0, 7), (0,)])
def test_centroids_of_any_labels(spark, labels):
    rows = [(i, [float(i), 2.0], c) for i, c in enumerate(labels)]
    clustering = spark.createDataFrame(rows, "point_id long, features array<double>, cluster int")
    assert [r.cluster for r in km.cluster_centroids(clustering).collect()] == list(labels)


def test_one_cluster_with_default_seeding_is_the_mean(spark):
    points = spark.createDataFrame([(1, [1.0, 4.0]), (2, [3.0, 0.0])], "point_id long, features array<double>")
    assert km.mllib_centers(points, 1) == [[2.0, 2.0]]


def test_text_files_become_numbered_lines(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x+y.txt").write_bytes(b"one\r\n\ntwo \rthree")
    (tmp_path / "z.txt").write_bytes("".join(f"line {i}\n" for i in range(3000)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.file_name, r.line_no, r.line) for r in rows[:4]] == [
        ("a b/x+y.txt", 1, "one"), ("a b/x+y.txt", 2, ""), ("a b/x+y.txt", 3, "two "), ("a b/x+y.txt", 4, "three")]
    assert [(r.line_no, r.line) for r in rows[4:]] == [(i + 1, f"line {i}") for i in range(3000)]
    assert len({r.line_id for r in rows}) == len(rows)


def test_line_ids_stay_when_files_come_and_go(spark, tmp_path):
    ids = lambda: {(r.file_name, r.line_no): r.line_id for r in read_text_lines(spark, str(tmp_path)).collect()}
    (tmp_path / "m.txt").write_text("one\ntwo\n")
    before = ids()
    for name in ("b.txt", "z.txt"):
        (tmp_path / name).write_text("x\n" * 50)
    (tmp_path / "empty.txt").write_text("")
    after = ids()
    assert len(before) == 2 and {k: after[k] for k in before} == before
    assert len(after) == len(set(after.values())) == 102


def test_files_whose_ids_overlap_are_moved(spark):
    # Far more lines than any file has, so that hashes of names do not keep them apart.
    files = spark.createDataFrame([(f"f{i}", 1 << 53) for i in range(60)], "file_name string, n_lines long")
    placed = sorted((r.first_id, r.first_id + (1 << 53)) for r in _first_ids(files).collect())
    assert len(placed) == 60 and all(a[1] <= b[0] for a, b in zip(placed, placed[1:]))


def test_points_of_many_coordinates_and_labels(spark):
    # One expression per coordinate or label would take minutes here.
    n, dims, k = 1200, 1536, 400
    draw = np.random.default_rng(7)
    label = np.r_[np.arange(k), draw.integers(0, k, n - k)]
    x = draw.normal(0, 1, (k, dims))[label] + draw.normal(0, 0.7, (n, dims))
    clustering = spark.createDataFrame([(i, x[i].tolist(), int(label[i])) for i in range(n)], "point_id long, features array<double>, cluster int").persist()
    means = np.stack([x[label == j].mean(axis=0) for j in range(k)])
    spread = np.array([((x[label == j] - means[j]) ** 2).sum() for j in range(k)])
    centers = {r.cluster: r for r in km.cluster_centroids(clustering).collect()}
    assert np.allclose([centers[j].center for j in range(k)], means) and np.allclose([centers[j].sse for j in range(k)], spread)
    dist = np.stack([((x - m) ** 2).sum(axis=1) for m in means], axis=1)
    moved = {r.point_id: r.nearest_cluster for r in km.misassigned_points(clustering, {j: means[j].tolist() for j in range(k)}).collect()}
    assert moved == {i: int(dist[i].argmin()) for i in range(n) if dist[i].argmin() != label[i]}
    d = dist + spread / np.bincount(label)
    a, others = d[np.arange(n), label], np.where(np.arange(k) == label[:, None], np.inf, d).min(axis=1)
    assert silhouette.exact_silhouette(clustering, k).first().silhouette == pytest.approx(((others - a) / np.maximum(a, others)).mean())
    clustering.unpersist()
