import random

import pytest

from sparkwright.operators import clustering as km

SCHEMA = "point_id bigint, features array<double>"


def blobs(spark):
    rows, pid = [], 3
    centers = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    firsts = []
    for j, (x, y) in enumerate(centers):
        offsets = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
        firsts.append((j, [x + offsets[0][0], y + offsets[0][1]]))
        for dx, dy in offsets[1:]:
            rows.append((pid, [x + dx, y + dy]))
            pid += 1
    return spark.createDataFrame(firsts + rows, SCHEMA)


def lloyd_reference(points, k, max_iter):
    centers = [list(p[1]) for p in sorted(points)[:k]]
    for _ in range(max_iter):
        groups = {j: [] for j in range(k)}
        for _, f in points:
            d = [(sum((a - b) ** 2 for a, b in zip(f, c)), j) for j, c in enumerate(centers)]
            groups[min(d)[1]].append(f)
        moved = [[sum(col) / len(g) for col in zip(*g)] if g else centers[j] for j, g in groups.items()]
        if moved == centers:
            break
        centers = moved
    return centers


def test_first_k_recovers_blobs(spark):
    model = km.kmeans_fit(blobs(spark), 3, 10).orderBy("cluster").collect()
    assert [list(r["center"]) for r in model] == [[0.0, 0.0], [100.0, 0.0], [0.0, 100.0]]
    assert sum(r["sse"] for r in model) == pytest.approx(24.0)
    assert [r["size"] for r in model] == [4, 4, 4]


def test_lloyd_matches_reference(spark):
    rng = random.Random(5)
    pts = [(i, [rng.gauss((i % 4) * 3, 1.5), rng.gauss((i % 3) * 2, 1.0), rng.uniform(0, 1)]) for i in range(120)]
    model = km.kmeans_fit(spark.createDataFrame(pts, SCHEMA), 4, 15).orderBy("cluster").collect()
    expected = lloyd_reference(pts, 4, 15)
    for r, c in zip(model, expected):
        assert list(r["center"]) == pytest.approx(c, rel=1e-9, abs=1e-9)


def test_cost_equals_total_sse(spark):
    df = blobs(spark)
    model = km.kmeans_fit(df, 3, 10)
    cost = km.kmeans_cost(df, km.model_centers(model)).collect()[0]
    assert cost["cost"] == pytest.approx(sum(r["sse"] for r in model.collect()))
    assert cost["n_points"] == 12


def test_assignment_ties_go_to_lowest_center(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [2.0])], SCHEMA)
    got = {r["point_id"]: r["cluster"] for r in km.assign_clusters(df, [[1.0], [1.0], [3.0]]).collect()}
    assert got == {1: 0, 2: 0}


def test_default_init_finds_blobs(spark):
    model = km.kmeans_fit_default_init(blobs(spark), 3, 20, seed=1).collect()
    assert sorted(r["size"] for r in model) == [4, 4, 4]
    assert sum(r["sse"] for r in model) == pytest.approx(24.0)


def test_sweep_peaks_at_three(spark):
    from sparkwright.plans.clustering import sweep

    rows = sweep(blobs(spark), 2, 3, 10, 100, 42, default_init=False)
    best = max((r for r in rows if r[3] is not None), key=lambda r: r[3])
    assert best[0] == 3


def test_joint_sweep_equals_one_model_at_a_time(spark):
    from sparkwright.operators import silhouette as sil
    from sparkwright.plans.clustering import sweep

    rng = random.Random(11)
    pts = spark.createDataFrame([(i, [rng.gauss((i % 5) * 4, 1.0), rng.gauss((i % 2) * 3, 1.0)]) for i in range(150)],
                                SCHEMA).cache()
    rows = {r[0]: r for r in sweep(pts, 2, 4, 10, 60, 42, default_init=False)}
    for k in range(2, 6):
        model = km.kmeans_fit(pts, k, 10)
        centers = km.model_centers(model)
        labeled = km.assign_clusters(pts, centers, keep=("point_id", "features"))
        expected = sil.approx_silhouette(labeled, k, 60 // k, 42).collect()[0]["silhouette"]
        assert rows[k][2] == 60 // k
        assert rows[k][3] == pytest.approx(expected, abs=1e-9)
        assert rows[k][4] == pytest.approx(sum(r["sse"] for r in model.collect()), rel=1e-9)


def test_refined_clusters_and_moves(spark):
    import random

    draw = random.Random(5)
    places = {1: (0.0, 0.0), 4: (6.0, 0.0), 5: (0.0, 6.0)}
    truth = [draw.choice(list(places)) for _ in range(300)]
    given = [label if draw.random() < 0.8 else draw.choice(list(places)) for label in truth]
    rows = [(i, [x + draw.gauss(0, 0.5) for x in places[label]], old) for i, (label, old) in enumerate(zip(truth, given))]
    refined = km.refine_clustering(spark.createDataFrame(rows, "point_id long, features array<double>, cluster int"), 2)
    found = {r.point_id: r for r in refined.collect()}
    assert [found[i].new_cluster for i in range(300)] == truth
    for label in places:
        old = [r[1] for r in rows if r[2] == label]
        center = [sum(x) / len(old) for x in zip(*old)]
        assert all(abs(found[i].dist_before - sum((a - b) ** 2 for a, b in zip(f, center))) < 1e-9 for i, f, c in rows if c == label)
    moves = km.label_moves(refined).collect()
    assert sum(r.n_points for r in moves) == 300 and sum(r.cost_after for r in moves) < sum(r.cost_before for r in moves)


def test_elbow_explains_spread(spark):
    rows = [(i, [float(i % 3) * 100, float(i % 2)]) for i in range(60)]
    found = km.kmeans_elbow(spark.createDataFrame(rows, "point_id long, features array<double>"), range(1, 9)).collect()
    assert found[0].centers == [[100.0, 0.5]] and found[0].explained == 0 and all(r.n_points == 60 for r in found)
    assert found[2].explained > 0.99 and found[7].k_found <= 6
    same = km.kmeans_elbow(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(9)], "point_id long, features array<double>"), [2]).collect()[0]
    assert (same.k_found, same.cost, same.explained) == (1, 0.0, None)


def test_silhouettes_agree_where_nothing_is_left_out(spark, data_dir):
    from sparkwright.plans import clustering

    rows = clustering.silhouette_by_k_exact(spark, f"{data_dir}/sf0.001", h=3, sample_size=10**9).collect()
    assert len(rows) == 3 and all(r.exact_silhouette == r.silhouette for r in rows)
