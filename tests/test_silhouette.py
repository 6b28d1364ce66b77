import random

import pytest

from sparkwright.operators import sampling as smp
from sparkwright.operators import silhouette as sil

SCHEMA = "point_id bigint, features array<double>, cluster int"
POINTS = [(0, [0.0], 0), (1, [2.0], 0), (2, [10.0], 1), (3, [12.0], 1)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(points, sample, t, k, divisor="expected"):
    """Per-point scores by the definition: sums over sampled points, divided per cluster."""
    sizes = [sum(1 for p in points if p[2] == j) for j in range(k)]
    drawn = [sum(1 for q in sample if q[2] == j) for j in range(k)]
    out = {}
    for pid, f, c in points:
        d = []
        for j in range(k):
            total = sum(sum((a - b) ** 2 for a, b in zip(f, q[1])) for q in sample if q[2] == j)
            div = drawn[j] if divisor == "actual" else (sizes[j] if t is None else min(t, sizes[j]))
            d.append(0.0 if drawn[j] == 0 or div == 0 else total / div)
        a = d[c]
        b = min(d[j] for j in range(k) if j != c) if k > 1 else None
        s = None if b is None or max(a, b) == 0 else (b - a) / max(a, b)
        out[pid] = (a, b, s)
    return out


@pytest.mark.parametrize("t, sample_ids, approx, sampled", [
    (2, [0, 1, 2, 3], 0.979608, 0.979608),
    (1, [0, 1, 2], 0.970277, 0.965833),
    (1, [0, 1], 0.0, -1.0),
])
def test_fixed_sample_cases(spark, t, sample_ids, approx, sampled):
    pts = frame(spark, POINTS)
    sample = frame(spark, [p for p in POINTS if p[0] in sample_ids])
    a = sil.approx_silhouette(pts, 2, t, sample=sample).collect()[0]
    s = sil.sample_silhouette(pts, 2, t, sample=sample).collect()[0]
    assert a["silhouette"] == pytest.approx(approx, abs=1e-6)
    assert s["silhouette"] == pytest.approx(sampled, abs=1e-6)


def test_singleton_cluster_scores_one(spark):
    rows = POINTS[:3]
    r = sil.approx_silhouette(frame(spark, rows), 2, 2).collect()[0]
    assert r["silhouette"] == pytest.approx(0.982917, abs=1e-6)


def test_undefined_cases_are_null(spark):
    assert sil.approx_silhouette(frame(spark, POINTS), 3, 2).collect()[0]["silhouette"] is None
    same = [(i, [1.0], i % 2) for i in range(4)]
    assert sil.approx_silhouette(frame(spark, same), 2, 2).collect()[0]["silhouette"] is None


def test_label_outside_range_fails(spark):
    with pytest.raises(Exception):
        sil.approx_silhouette(frame(spark, POINTS), 1, 2).collect()


def test_unequal_dimensions_fail(spark):
    with pytest.raises(Exception):
        sil.approx_silhouette(frame(spark, POINTS + [(4, [1.0, 2.0], 0)]), 2, 2).collect()


def test_moments_match_pairwise_on_random_clusterings(spark):
    rng = random.Random(7)
    for _ in range(3):
        k = rng.randint(2, 4)
        rows = [(i, [rng.uniform(-5, 5) + 1e6, rng.uniform(-5, 5)], rng.randrange(k)) for i in range(60)]
        rows += [(60 + j, [float(j), 0.0], j) for j in range(k)]
        pts = frame(spark, rows)
        t = rng.randint(1, 8)
        drawn = smp.stratified_sample(pts, t, seed=3, k=k).collect()
        sample = [(r["point_id"], list(r["features"]), r["cluster"]) for r in drawn]
        expected = brute_force(rows, sample, t, k)
        got = {r["point_id"]: (r["a"], r["b"], r["s"]) for r in sil.point_silhouette(pts, k, t, seed=3).collect()}
        for pid, (a, b, s) in expected.items():
            ga, gb, gs = got[pid]
            assert ga == pytest.approx(a, rel=1e-6, abs=1e-6) and gb == pytest.approx(b, rel=1e-6, abs=1e-6)
            assert (gs is None) == (s is None)
            if s is not None:
                assert gs == pytest.approx(s, abs=1e-6)
            assert gs is None or -1 <= gs <= 1


def test_exact_equals_approx_when_everything_is_sampled(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 3 * 5, 1), rng.gauss(0, 1)], i % 3) for i in range(45)]
    pts = frame(spark, rows)
    exact = sil.exact_silhouette(pts, 3).collect()[0]["silhouette"]
    approx = sil.approx_silhouette(pts, 3, 100).collect()[0]["silhouette"]
    brute = brute_force(rows, rows, None, 3)
    assert exact == pytest.approx(approx, abs=1e-9)
    assert exact == pytest.approx(sum(v[2] for v in brute.values()) / len(rows), abs=1e-9)


def test_sample_does_not_depend_on_partitioning(spark):
    rows = [(i, [float(i)], i % 4) for i in range(400)]
    a = {r["point_id"] for r in smp.stratified_sample(frame(spark, rows).repartition(1), 10, 42, 4).collect()}
    b = {r["point_id"] for r in smp.stratified_sample(frame(spark, rows).repartition(7), 10, 42, 4).collect()}
    assert a == b and 0 < len(a) < 400


def test_sizes_zero_filled_and_fractions(spark):
    sizes = {r["cluster"]: r["size"] for r in smp.cluster_sizes(frame(spark, POINTS), 4).collect()}
    assert sizes == {0: 2, 1: 2, 2: 0, 3: 0}
    fr = {r["cluster"]: r["fraction"] for r in smp.sampling_fractions(smp.cluster_sizes(frame(spark, POINTS), 3), 1).collect()}
    assert fr == {0: 0.5, 1: 0.5, 2: 1.0}
    zero = {r["fraction"] for r in smp.sampling_fractions(smp.cluster_sizes(frame(spark, POINTS), 2), 0).collect()}
    assert zero == {0.0}


def test_random_sample_of_all_points_gives_the_exact_score(spark, data_dir):
    from sparkwright.plans import clustering

    tables = f"{data_dir}/sf0.001"
    exact = clustering.exact_silhouette(spark, tables).first()
    for t, all_drawn in ((10**9, True), (20, False)):
        row = clustering.silhouette_report_random_sample(spark, tables, t=t).first()
        assert row.n_points == exact.n_points
        assert (row.n_sampled == row.n_points) == all_drawn
        if all_drawn:
            assert row.approx_silhouette == pytest.approx(exact.silhouette)
            assert row.sample_silhouette == pytest.approx(exact.silhouette)
