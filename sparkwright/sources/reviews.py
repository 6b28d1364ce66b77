"""Product reviews: ``ProductID,UserID,Rating[,Timestamp[,...]]`` lines, positional, unquoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numbers import is_decimal, is_integer, to_double
from sparkwright.functions.text import is_blank, split_dropping_trailing, strip_cr, with_computed
from sparkwright.sources.lines import read_lines

REVIEW_COLUMNS = ["line_id", "product_id", "user_id", "rating"]

# Reasons a review line is set aside, checked in this order.
REASON_EMPTY = "empty"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_RATING = "bad_rating"

# Seconds that a timestamp can hold, as it counts microseconds in 64 bits.
_MAX_SECONDS = (2**63 - 1) // 1_000_000


def classify_reviews(lines: DataFrame) -> DataFrame:
    """Every line with its parsed review fields and ``reason`` (NULL when the line is a review).

    Fields are split at every comma with trailing empty fields dropped. A line is a review when it
    has at least three fields and the third, trimmed of characters at or below U+0020, is a
    decimal number, NaN or Infinity. Product and user ids are kept exactly as written: no
    trimming or case folding. Fields after the third are ignored, except that an integer fourth
    field is read as the review time in Unix seconds.
    """
    staged = with_computed(lines, "_text", strip_cr(F.col("line")))
    staged = with_computed(staged, "_fields", split_dropping_trailing(F.col("_text"), ","))
    n_fields = F.size("_fields")
    rating_field = F.try_element_at("_fields", F.lit(3))
    time_field = F.try_element_at("_fields", F.lit(4))
    seconds = time_field.try_cast("long")
    reason = (F.when(n_fields < 3, F.when(is_blank(F.col("_text")), F.lit(REASON_EMPTY)).otherwise(F.lit(REASON_TOO_FEW_FIELDS)))
              .when(~is_decimal(rating_field, allow_special=True), F.lit(REASON_BAD_RATING)))
    return with_computed(staged, "reason", reason).select(
        *lines.columns,
        F.try_element_at("_fields", F.lit(1)).alias("product_id"),
        F.try_element_at("_fields", F.lit(2)).alias("user_id"),
        to_double(rating_field).alias("rating"),
        F.when(is_integer(time_field) & seconds.between(-_MAX_SECONDS, _MAX_SECONDS),
               F.timestamp_seconds(seconds)).alias("review_time"),
        "reason",
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """``(line_id, product_id, user_id, rating)`` for the lines that are reviews; repeats kept."""
    return classify_reviews(lines).where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def read_reviews(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Typed reviews of a landed review table."""
    return parse_reviews(read_lines(spark, path, partitions))
