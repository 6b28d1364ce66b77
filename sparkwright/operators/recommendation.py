"""Predicting how a user would rate a product, from all ratings so far.

A prediction is the mean of all ratings, plus how far the user rates above it, plus how far the product
is rated above it, plus how well their hidden factors match. The first two settle most of it and need few
ratings; the factors, fitted to what is left by alternating least squares, add the user's taste. Whatever
is unknown of a user or product counts as average, so every pair has a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.joins import join_spread
from sparkwright.session import shared_dir

PRIOR = 3.0  # average ratings that every user and product is taken to have in addition
OFFSET_ROUNDS = 3


@dataclass
class RatingModel:
    """Mean and range of all ratings; ``users`` and ``products`` with their ``offset`` from the mean and ``factors`` (null if unknown)."""

    mean: float
    least: float
    most: float
    users: DataFrame
    products: DataFrame


def numbered(values: DataFrame, key: str, partitions: int) -> DataFrame:
    """Distinct values of ``key`` with ``number``, an integer of their own, below their count but for uneven partitions.

    Numbers depend on the values and ``partitions`` only, not on how rows arrive.
    """
    placed = values.select(key).distinct().repartition(partitions, key).sortWithinPartitions(key)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.select(key, (row * partitions + F.spark_partition_id()).cast("int").alias("number")).checkpoint()


def _offsets(ratings: DataFrame, key: str, other: str, offsets: DataFrame | None) -> DataFrame:
    """How far each ``key`` is above the mean once the offsets of the ``other`` side are taken off."""
    rest = F.col("above")
    if offsets is not None:
        ratings, rest = join_spread(ratings, offsets, other, "line_id"), rest - F.col("offset")
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count("*") + PRIOR)).alias("offset")).checkpoint()


def fit_ratings(reviews: DataFrame, rank: int = 8, rounds: int = 8, penalty: float = 0.5, seed: int = 42, partitions: int = 8) -> RatingModel:
    """Fit a model to ``reviews (line_id, product_id, user_id, rating)``.

    Ratings must be finite; repeats count each time. Without reviews every prediction is 0. There may be up
    to 2^31 users and as many products.
    """
    shared_dir(reviews.sparkSession)
    reviews = reviews.select("line_id", "product_id", "user_id", "rating").persist()
    users, products = numbered(reviews, "user_id", partitions), numbered(reviews, "product_id", partitions)
    mean, least, most = (value or 0.0 for value in reviews.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first())
    ratings = join_spread(reviews, users.withColumnRenamed("number", "user"), "user_id", "line_id")
    ratings = (join_spread(ratings, products.withColumnRenamed("number", "product"), "product_id", "line_id")
               .select("line_id", "user", "product", (F.col("rating") - mean).alias("above")).checkpoint())
    reviews.unpersist()
    of_products = None
    for _ in range(OFFSET_ROUNDS):
        of_users = _offsets(ratings, "user", "product", of_products)
        of_products = _offsets(ratings, "product", "user", of_users)
    rest = (join_spread(join_spread(ratings, of_users, "user", "line_id"), of_products.withColumnRenamed("offset", "of_product"), "product", "line_id")
            .select("user", "product", (F.col("above") - F.col("offset") - F.col("of_product")).cast("float").alias("rest")))
    factors = {"user": None, "product": None}
    if not users.isEmpty():
        als = ALS(userCol="user", itemCol="product", ratingCol="rest", rank=rank, maxIter=rounds, regParam=penalty, seed=seed,
                  numUserBlocks=partitions, numItemBlocks=partitions)
        model = als.fit(rest)
        factors = {"user": model.userFactors, "product": model.itemFactors}

    def described(names: DataFrame, offsets: DataFrame, side: str) -> DataFrame:
        table = names.join(offsets.withColumnRenamed(side, "number"), "number", "left")
        if factors[side] is None:
            return table.select(names.columns[0], "offset", F.lit(None).cast("array<float>").alias("factors"))
        found = factors[side].select(F.col("id").alias("number"), F.col("features").alias("factors"))
        return table.join(found, "number", "left").select(names.columns[0], "offset", "factors").checkpoint()

    return RatingModel(mean, least, most, described(users, of_users, "user"), described(products, of_products, "product"))


def _match(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def predict_ratings(pairs: DataFrame, model: RatingModel, id: str = "line_id") -> DataFrame:
    """``pairs`` with a ``prediction`` for their ``user_id`` and ``product_id``, never null, within the range of known ratings.

    ``id`` names a column that differs between rows; it only decides which task a row goes to.
    """
    users = model.users.select("user_id", F.struct("offset", "factors").alias("_user"))
    products = model.products.select("product_id", F.struct("offset", "factors").alias("_product"))
    joined = join_spread(join_spread(pairs, users, "user_id", id, "left"), products, "product_id", id, "left")
    parts = [F.col("_user.offset"), F.col("_product.offset"), _match(F.col("_user.factors"), F.col("_product.factors"))]
    expected = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(model.mean))
    return joined.select(*pairs.columns, F.greatest(F.lit(model.least), F.least(F.lit(model.most), expected)).alias("prediction"))
