import math
import random
from collections import defaultdict

from sparkwright.operators import similarity


def cosines(rows):
    """Exact similarity of all pairs of products."""
    opinions = defaultdict(list)
    for user, product, rating in rows:
        opinions[user, product].append(rating)
    vectors = defaultdict(dict)
    for (user, product), ratings in opinions.items():
        vectors[product][user] = sum(ratings) / len(ratings)
    length = {p: math.sqrt(sum(x * x for x in v.values())) for p, v in vectors.items()}
    names = sorted(p for p in vectors if length[p] > 1e-9 and len(vectors[p]) >= 20)
    return {(a, b): sum(x * vectors[b].get(u, 0) for u, x in vectors[a].items()) / (length[a] * length[b])
            for a in names for b in names if a < b}


def made_ratings(products, users, seed=3):
    """Made-up normalized ratings of users with one of two tastes; every tenth user rates all products."""
    draw = random.Random(seed)
    rows = []
    for user in range(users):
        taste = draw.choice((-1, 1))
        for product in range(products):
            if user % 10 == 0 or draw.random() < 0.3:
                rows.append((f"u{user}", f"p{product:02}", taste * (1 if product % 2 else -1) * draw.random() * 2 + draw.gauss(0, 1.5)))
    return rows


def found_pairs(spark, rows, **options):
    found = similarity.similar_products(spark.createDataFrame(rows, "user_id string, product_id string, norm_rating double"), **options)
    return {(r.product_a, r.product_b): r.similarity for r in found.collect()}


def test_pairs_are_exact_up_to_the_sample_size(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PRODUCTS_AT_ONCE", 7)  # active users are split into several groups
    rows = made_ratings(30, 200)
    rows += [(f"u{i}", "unrated", 0.0) for i in range(30)] + [("u1", "p00", 1.0), ("u1", "p01", float("nan"))] + [(f"u{i}", "rare", 2.0) for i in range(19)]
    expected = {pair: s for pair, s in cosines([r for r in rows if r[2] == r[2]]).items() if s >= 0.1}
    found = found_pairs(spark, rows)
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(math.isclose(found[pair], s, abs_tol=1e-9) for pair, s in expected.items())


def test_samples_of_popular_products_stay_close(spark):
    rows = made_ratings(12, 6000)
    exact, samples = cosines(rows), 800
    found = found_pairs(spark, rows, samples=samples, least=-1.0)
    errors = [found.get(pair, 0.0) - s for pair, s in exact.items()]
    assert max(map(abs, errors)) < 4 * math.sqrt(3 / samples)
    assert 0 < math.sqrt(sum(e * e for e in errors) / len(errors)) < math.sqrt(3 / samples)
