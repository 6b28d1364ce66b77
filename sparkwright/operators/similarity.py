"""Products that the same users rate alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.hashing import hash_bucket
from sparkwright.functions.joins import join_spread
from sparkwright.operators.ratings import finite

NO_OPINION = 1e-9  # a normalized rating below this is a rounding error of 0
PRODUCTS_AT_ONCE = 1000  # of one user that are paired within a task


def sample_opinions(normalized: DataFrame, min_users: int, samples: int, seed: int) -> DataFrame:
    """``(user_id, product_id, share, chance)``: each user's part in the unit-length vector of a product, sampled.

    An opinion stays with a ``chance`` that grows with its part, so that a product keeps at most about
    ``2 * samples`` of them. All products draw by the same number per user: two popular ones keep the
    same users as far as possible.
    """
    rating = F.avg("norm_rating")
    opinions = (normalized.where(finite("norm_rating")).groupBy("user_id", "product_id")
                .agg(F.when(F.abs(rating) > NO_OPINION, rating).otherwise(0.0).alias("v")).persist())
    products = (opinions.groupBy("product_id").agg(F.count("*").alias("n"), F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
                .where((F.col("n") >= min_users) & (F.col("length") > 0)))
    share = F.col("v") / F.col("length")
    chance = F.least(F.lit(1.0), samples * F.greatest(share * share, 1 / F.col("n")))
    draw = hash_bucket(seed, 1 << 30, F.col("user_id")) / float(1 << 30)
    return (join_spread(opinions.where("v != 0"), products, "product_id", "user_id")
            .select("user_id", "product_id", share.alias("share"), chance.alias("chance")).where(draw < F.col("chance")))


def similar_products(normalized: DataFrame, min_users: int = 20, least: float = 0.1, samples: int = 12_800, seed: int = 42) -> DataFrame:
    """``(product_a, product_b, similarity)``: pairs whose cosine over their users' mean normalized ratings reaches ``least``.

    Products with fewer than ``min_users`` reviewers take no part. Between products of up to ``samples``
    reviewers the cosine is exact; beyond, it is an unbiased estimate with a standard error of at most
    ``sqrt(3 / samples)``, 0.015 by default, so popular products do not pair all their reviewers' lists.
    The products of an active user are dealt into groups, and each two groups are paired in a task of their own.
    """
    opinions = sample_opinions(normalized, min_users, samples, seed).persist()
    users = opinions.groupBy("user_id").agg(F.ceil(F.count("*") / PRODUCTS_AT_ONCE).cast("int").alias("groups"))
    dealt = (join_spread(opinions, users, "user_id", "product_id")
             .withColumn("group", F.pmod(F.xxhash64("product_id"), F.col("groups")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))))
    a = dealt.select("user_id", F.col("group").alias("group_a"), F.col("other").alias("group_b"), F.col("product_id").alias("product_a"),
                     F.col("share").alias("share_a"), F.col("chance").alias("chance_a"))
    b = dealt.select("user_id", F.col("other").alias("group_a"), F.col("group").alias("group_b"), F.col("product_id").alias("product_b"),
                     F.col("share").alias("share_b"), F.col("chance").alias("chance_b"))
    both = F.col("share_a") * F.col("share_b") / F.least("chance_a", "chance_b")
    return (a.join(b, ["user_id", "group_a", "group_b"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.sum(both).alias("similarity")).where(F.col("similarity") >= least))
