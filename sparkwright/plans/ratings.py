"""Review jobs over the ``review_lines`` landing table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.hashing import md5_uniform
from sparkwright.operators import ratings as ops
from sparkwright.operators.recommendation import fit_ratings
from sparkwright.operators.recommendation import predict_ratings as predict
from sparkwright.operators.similarity import similar_products as similar
from sparkwright.sources.lines import read_lines, table_path
from sparkwright.sources.reviews import parse_reviews

TABLE = "review_lines"
HELD_BACK = 0.2  # share of the reviews that predictions are judged by and do not learn from


def _reviews(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return parse_reviews(read_lines(spark, table_path(tables_dir, TABLE), partitions))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, product_id, user_id, rating)`` for the lines the review parser accepts."""
    return _reviews(spark, tables_dir)


def user_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, n_reviews, mean_rating)``."""
    return ops.user_mean_rating(_reviews(spark, tables_dir))


def normalize_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with ``norm_rating``."""
    return ops.normalize_ratings(_reviews(spark, tables_dir))


def above_user_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized reviews strictly above their user's mean."""
    return ops.above_user_mean(ops.normalize_ratings(_reviews(spark, tables_dir)))


def max_normalized_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(product_id, max_norm_rating)`` of the products with a positive normalized rating."""
    return ops.max_normalized_rating(ops.normalize_ratings(_reviews(spark, tables_dir)))


def max_normalized_rating_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(product_id, max_norm_rating)`` plain maximum, NaN ignored."""
    return ops.max_normalized_rating(ops.normalize_ratings(_reviews(spark, tables_dir)), positive_only=False)


def max_normalized_rating_salted(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """The positive maximum per partition, then per hash bucket, then per product."""
    return ops.max_normalized_rating_salted(ops.normalize_ratings(_reviews(spark, tables_dir, buckets)), buckets)


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``(rank, product_id, max_norm_rating)`` of the ``n`` best products."""
    return ops.top_products(ops.max_normalized_rating(ops.normalize_ratings(_reviews(spark, tables_dir))), n)


def top_products_report(spark: SparkSession, tables_dir: str, partitions: int = 8, n: int = 10) -> DataFrame:
    """The top products job: raw review lines spread over ``partitions`` tasks to the top ``n``."""
    reviews = _reviews(spark, tables_dir, partitions)
    return ops.top_products(ops.max_normalized_rating(ops.normalize_ratings(reviews)), n)


def top_products_by_segment(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best products of each product category and each reviewer region, as the newest records name them."""
    categories = ops.latest_value(spark.read.parquet(table_path(tables_dir, "product_records")), "product_id", "category")
    regions = ops.latest_value(spark.read.parquet(table_path(tables_dir, "user_records")), "user_id", "region")
    return ops.top_products_by_segment(ops.normalize_ratings(_reviews(spark, tables_dir)), categories, regions, n)


def rating_against_past_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review beside the mean of its user's earlier ones."""
    return ops.rating_against_past_mean(_reviews(spark, tables_dir))


def product_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, median and high normalized rating of each product, within a hundredth of its reviews in rank."""
    return ops.product_rating_quantiles(ops.normalize_ratings(_reviews(spark, tables_dir)))


def predict_ratings(spark: SparkSession, tables_dir: str, seed: int = 42, partitions: int = 8) -> DataFrame:
    """A fifth of the reviews, drawn by a hash of ``line_id``, with the rating that all others lead to expect."""
    reviews = _reviews(spark, tables_dir).where(ops.finite("rating"))
    draw = md5_uniform(seed, F.col("line_id"))
    model = fit_ratings(reviews.where(draw >= HELD_BACK), seed=seed, partitions=partitions)
    return predict(reviews.where(draw < HELD_BACK), model)


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same users rate alike, for lists of what else people liked."""
    return similar(ops.normalize_ratings(_reviews(spark, tables_dir)))


# Reference SQL (DuckDB dialect) over a view ``review_lines``: the same review parser written
# with string_split and regular expressions, the user mean as a window, the maxima as GROUP BY.
REVIEWS_SQL = r"""
WITH t AS (SELECT line_id, regexp_replace(line, '\r$', '') AS text FROM review_lines),
     f AS (SELECT line_id, text,
                  CASE WHEN text = '' THEN ['']
                       WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS fields
           FROM t),
     r AS (SELECT line_id, fields[1] AS product_id, fields[2] AS user_id,
                  regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rating_text
           FROM f WHERE len(fields) >= 3)
SELECT line_id, product_id, user_id, CAST(rating_text AS DOUBLE) AS rating
FROM r WHERE regexp_full_match(rating_text, '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
"""

READ_REVIEWS_SQL = REVIEWS_SQL

USER_MEAN_RATING_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_reviews, avg(rating) AS mean_rating FROM ({REVIEWS_SQL}) GROUP BY user_id
"""

NORMALIZE_RATINGS_SQL = f"""
SELECT line_id, product_id, user_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS norm_rating
FROM ({REVIEWS_SQL})
"""

ABOVE_USER_MEAN_SQL = f"SELECT * FROM ({NORMALIZE_RATINGS_SQL}) WHERE norm_rating > 0 AND NOT isnan(norm_rating)"

MAX_NORMALIZED_RATING_SQL = f"""
SELECT product_id, max(norm_rating) AS max_norm_rating FROM ({ABOVE_USER_MEAN_SQL}) GROUP BY product_id
"""

MAX_NORMALIZED_RATING_ALL_SQL = f"""
SELECT product_id, max(norm_rating) AS max_norm_rating
FROM ({NORMALIZE_RATINGS_SQL}) WHERE NOT isnan(norm_rating) GROUP BY product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY max_norm_rating DESC, product_id)::INTEGER AS rank, product_id, max_norm_rating
FROM ({MAX_NORMALIZED_RATING_SQL}) ORDER BY max_norm_rating DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_BY_SEGMENT_SQL = f"""
WITH categories AS (SELECT product_id, category FROM product_records QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_id DESC) = 1),
     regions AS (SELECT user_id, region FROM user_records QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_id DESC) = 1),
     above AS ({ABOVE_USER_MEAN_SQL}),
     maxima AS (SELECT 'category' AS dimension, category AS segment, product_id, max(norm_rating) AS max_norm_rating
                FROM above LEFT JOIN categories USING (product_id) GROUP BY ALL
                UNION ALL
                SELECT 'region', region, product_id, max(norm_rating) FROM above LEFT JOIN regions USING (user_id) GROUP BY ALL)
SELECT dimension, segment, row_number() OVER (PARTITION BY dimension, segment ORDER BY max_norm_rating DESC, product_id)::INTEGER AS rank,
       product_id, max_norm_rating
FROM maxima QUALIFY rank <= 10
"""

RATING_AGAINST_PAST_MEAN_SQL = f"""
SELECT *, rating - mean_before AS past_norm_rating
FROM (SELECT line_id, product_id, user_id, rating, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS mean_before
      FROM ({REVIEWS_SQL})
      WINDOW earlier AS (PARTITION BY user_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH v AS (SELECT user_id, product_id, avg(norm_rating) AS v FROM ({NORMALIZE_RATINGS_SQL}) WHERE isfinite(norm_rating) GROUP BY ALL),
     lengths AS (SELECT product_id, sqrt(sum(v * v)) AS length FROM v GROUP BY ALL HAVING count(*) >= 20 AND length > 1e-9)
SELECT a.product_id AS product_a, b.product_id AS product_b, sum(a.v * b.v) / any_value(la.length * lb.length) AS similarity
FROM v a JOIN v b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN lengths la ON la.product_id = a.product_id JOIN lengths lb ON lb.product_id = b.product_id
GROUP BY ALL HAVING similarity >= 0.1
"""
