"""Predicted ratings on held-back and on made-up reviews."""

import os
import random

from pyspark.sql import functions as F

from sparkwright.operators.recommendation import fit_ratings, numbered, predict_ratings
from sparkwright.plans import ratings

SCHEMA = "line_id long, product_id string, user_id string, rating double"


def error(rows, guess):
    return (sum((guess(r) - r.rating) ** 2 for r in rows) / len(rows)) ** 0.5


def test_held_back_ratings_are_predicted_and_influence_nothing(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    rows = ratings.predict_ratings(spark, tables).collect()
    reviews = {r.line_id: r for r in ratings.read_reviews(spark, tables).collect()}
    learned = [r.rating for i, r in reviews.items() if i not in {x.line_id for x in rows} and abs(r.rating) < float("inf")]
    mean = sum(learned) / len(learned)
    assert error(rows, lambda r: r.prediction) < 0.95 * error(rows, lambda r: mean)
    assert all((r.product_id, r.user_id, r.rating) == tuple(reviews[r.line_id])[1:] for r in rows)

    lines = spark.read.parquet(os.path.join(tables, "review_lines.parquet"))
    held = spark.createDataFrame([(r.line_id,) for r in rows], "held long")
    other = F.when(F.col("held").isNotNull(), F.concat_ws(",", *[F.split("line", ",")[i] for i in (0, 1)], F.lit("1.0"))).otherwise(F.col("line"))
    lines.join(held, lines.line_id == held.held, "left").withColumn("line", other).drop("held").write.parquet(str(tmp_path / "review_lines.parquet"))
    changed = {r.line_id: r.prediction for r in ratings.predict_ratings(spark, str(tmp_path)).collect()}
    assert {i: round(p, 4) for i, p in changed.items()} == {r.line_id: round(r.prediction, 4) for r in rows}


def test_taste_is_learned_where_averages_say_nothing(spark):
    # Made-up users of two tastes: each rates half of the products 5 and the others 1.
    draw = random.Random(3)
    pairs = [(u, p) for u in range(60) for p in range(40)]
    draw.shuffle(pairs)
    rows = [(i, f"p{p}", f"u{u}", 5.0 if (u + p) % 2 else 1.0) for i, (u, p) in enumerate(pairs)]
    reviews = spark.createDataFrame(rows, SCHEMA)
    found = predict_ratings(reviews.where("line_id >= 1600"), fit_ratings(reviews.where("line_id < 1600"), penalty=0.05)).collect()
    assert len(found) == 800 and error(found, lambda r: r.prediction) < 0.5


def test_unknown_users_and_products_get_the_best_guess_left(spark):
    reviews = spark.createDataFrame([(i, "good" if i % 2 else "bad", f"u{i}", 5.0 if i % 2 else 1.0) for i in range(400)], SCHEMA)
    model = fit_ratings(reviews)
    asked = spark.createDataFrame([(1, "good", "new", None), (2, "bad", None, None), (3, "new", "new", None), (4, None, None, None)], SCHEMA)
    guess = {r.line_id: r.prediction for r in predict_ratings(asked, model).collect()}
    assert guess[1] > 4.5 and guess[2] < 1.5 and guess[3] == guess[4] == 3.0
    assert [r.prediction for r in predict_ratings(asked.limit(1), fit_ratings(reviews.limit(0))).collect()] == [0.0]


def test_keys_are_numbered_alike_however_they_arrive(spark):
    keys = spark.range(5000).select((F.col("id") % 1700).cast("string").alias("key"))
    first, second = (sorted(map(tuple, numbered(k, "key", 8).collect())) for k in (keys, keys.repartition(3)))
    assert first == second and len({n for _, n in first}) == 1700 and max(n for _, n in first) < 4000
