import random

from sparkwright.operators.hotspots import find_hotspots, hotspot_summary


def brute_force(points, radius, parts):
    near = {i: [j for j, q in points.items() if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= radius * radius] for i, p in points.items()}
    dense = {i for i in points if len(near[i]) * parts >= len(points)}
    hotspot = {}
    for i in sorted(dense):
        todo = [] if i in hotspot else [i]
        while todo:
            j = todo.pop()
            if j not in hotspot:
                hotspot[j] = i
                todo += [k for k in near[j] if k in dense]
    return {i: (i in dense, hotspot[i] if i in dense else min((hotspot[j] for j in near[i] if j in dense), default=None)) for i in points}


def test_hotspots_equal_brute_force(spark):
    draw = random.Random(8)
    for parts, spread in ((60, 0.02), (25, 0.006)):
        points = {}
        for i in range(1200):  # made-up positions: a ring, blobs that nearly touch, repeated places and strays
            x, y = draw.choice([(0, 0), (0.03, 0.0), (0.05, 0.04), (-0.03, -0.03)])
            points[i] = ((x + draw.gauss(0, spread), y + draw.gauss(0, spread)) if i % 5 else (draw.uniform(-1, 1), draw.uniform(-1, 1)))
            if i % 11 == 0 and i:
                points[i] = points[i - 1]
        rows = spark.createDataFrame([(i, list(map(float, p))) for i, p in points.items()], "point_id long, features array<double>")
        result = find_hotspots(rows, 0.01, parts)
        found = {r.point_id: (r.dense, r.hotspot) for r in result.collect()}
        expected = brute_force(points, 0.01, parts)
        assert found == expected
        assert {h for _, h in expected.values()} - {None} == {r.hotspot for r in hotspot_summary(result).collect()}
        assert 50 < sum(d for d, _ in expected.values()) < 1150


def test_no_points(spark):
    assert find_hotspots(spark.createDataFrame([], "point_id long, features array<double>"), 0.01).count() == 0
