"""Landing jobs: raw lines to typed tables, with a quarantine of the lines that are set aside.

Each job classifies every line once and writes one snapshot holding both outcomes (column
``outcome`` = ``'accepted'`` or ``'quarantined'``), so the input is scanned a single time and
every line lands in exactly one of the two. Rerunning a job writes a new snapshot with the same
rows: the tables are replaced, never appended to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright import sinks
from sparkwright.functions.text import word_tokens
from sparkwright.operators import clustering as km
from sparkwright.operators.hotspots import find_hotspots, hotspot_summary
from sparkwright.session import shared_dir
from sparkwright.sources.documents import parse_documents
from sparkwright.sources.lines import LINE_COLUMNS, read_lines, read_text_lines, table_path
from sparkwright.sources.points import (REASON_BAD_DIMS, REASON_BAD_LABEL, REASON_UNPARSABLE,
                                        classify_labeled_points, classify_points)
from sparkwright.sources.reviews import classify_reviews

ACCEPTED, QUARANTINED = "accepted", "quarantined"

REVIEW_COLUMNS = ["line_id", "file_name", "line_no", "product_id", "user_id", "rating", "review_time", "received_at"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]
DOCUMENT_COLUMNS = ["doc_id", "file_name", "line_no", "text", "n_tokens"]
LABELED_POINT_COLUMNS = ["point_id", "file_name", "features", "cluster"]
POINT_COLUMNS = ["point_id", "file_name", "features"]


def _outcomes(classified: DataFrame, accepted_cols: list) -> DataFrame:
    """One frame with both outcomes: accepted columns set on accepted rows, the raw line on others."""
    ok = F.col("reason").isNull()
    cols = [F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
            "line_id", "file_name", "line_no", F.when(~ok, F.col("line")).alias("line"), "reason"]
    cols += [F.when(ok, c).alias(name) for name, c in accepted_cols]
    return classified.select(*cols)


def review_outcomes(lines: DataFrame) -> DataFrame:
    """Review lines classified: typed review fields, or a reason ``empty``, ``too_few_fields``, ``bad_rating``."""
    classified = classify_reviews(lines)
    return _outcomes(classified, [(c, F.col(c)) for c in
                                  ("product_id", "user_id", "rating", "review_time", "received_at")])


def labeled_point_outcomes(lines: DataFrame, k: int = 6, dims: int = 2) -> DataFrame:
    """Labeled point lines classified; reasons ``unparsable``, ``bad_dims``, ``bad_label`` in that order."""
    classified = classify_labeled_points(lines)
    reason = (F.when(F.col("features").isNull(), F.lit(REASON_UNPARSABLE))
              .when(F.size("features") != dims, F.lit(REASON_BAD_DIMS))
              .when((F.col("cluster") < 0) | (F.col("cluster") >= k), F.lit(REASON_BAD_LABEL)))
    return _outcomes(classified.withColumn("reason", reason),
                     [("features", F.col("features")), ("cluster", F.col("cluster"))])


def point_outcomes(lines: DataFrame, dims: int = 7) -> DataFrame:
    """Point lines classified; reasons ``unparsable`` or ``bad_dims`` (a line without its tag)."""
    classified = classify_points(lines)
    reason = (F.when(F.col("features").isNull(), F.lit(REASON_UNPARSABLE))
              .when(F.size("features") != dims, F.lit(REASON_BAD_DIMS)))
    return _outcomes(classified.withColumn("reason", reason), [("features", F.col("features"))])


def accepted_reviews(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == ACCEPTED).select(*REVIEW_COLUMNS)


def accepted_labeled_points(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == ACCEPTED)
            .select(F.col("line_id").alias("point_id"), "file_name", "features", "cluster"))


def accepted_points(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == ACCEPTED).select(F.col("line_id").alias("point_id"), "file_name", "features")


def quarantine(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def document_rows(lines: DataFrame) -> DataFrame:
    """Every line as a document with its token count; nothing is rejected."""
    docs = parse_documents(lines, keep_source=True)
    return docs.select("doc_id", "file_name", "line_no", "text", F.size(word_tokens(F.col("text"))).cast("long").alias("n_tokens"))


def _target(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or f"{shared_dir(spark)}/tables/{name}"


def land_reviews(spark: SparkSession, lines_path: str, out_dir: str) -> str:
    """Classify the review lines at ``lines_path`` and write them as a new snapshot of ``out_dir``."""
    lines = read_lines(spark, lines_path, extra_columns=("received_at",))
    return sinks.write_snapshot(review_outcomes(lines), out_dir)


def ingest_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land ``review_lines`` as the typed review table; returns the written table."""
    target = _target(spark, out_dir, "reviews")
    path = land_reviews(spark, table_path(tables_dir, "review_lines"), target)
    return accepted_reviews(spark.read.parquet(path))


def land_text_files(spark: SparkSession, folders: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Land folders of plain text files as line tables, and return all their lines with the ``source`` they are from.

    ``folders`` maps the name of each table to its folder of files. The tables are written below
    ``out_dir`` in the frame that all readers of :mod:`sparkwright.sources` take.
    """
    target = _target(spark, out_dir, "lines")
    landed = [spark.read.parquet(sinks.write_snapshot(read_text_lines(spark, folder), f"{target}/{name}")).select(F.lit(name).alias("source"), *LINE_COLUMNS)
              for name, folder in folders.items()]
    return reduce(DataFrame.unionByName, landed)


def ingest_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land ``doc_lines`` as the document table ``(doc_id, file_name, line_no, text, n_tokens)``."""
    target = _target(spark, out_dir, "documents")
    path = sinks.write_snapshot(document_rows(read_lines(spark, table_path(tables_dir, "doc_lines"))), target)
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)


def ingest_labeled_points(spark: SparkSession, tables_dir: str, k: int = 6, dims: int = 2,
                          out_dir: str | None = None) -> DataFrame:
    """Land ``labeled_point_lines`` as a clustering table, checking dimension and label range."""
    target = _target(spark, out_dir, "labeled_points")
    lines = read_lines(spark, table_path(tables_dir, "labeled_point_lines"))
    path = sinks.write_snapshot(labeled_point_outcomes(lines, k, dims), target)
    return accepted_labeled_points(spark.read.parquet(path))


def ingest_points(spark: SparkSession, tables_dir: str, dims: int = 7, out_dir: str | None = None) -> DataFrame:
    """Land ``point_lines`` as a point table of fixed dimension."""
    target = _target(spark, out_dir, "points")
    path = sinks.write_snapshot(point_outcomes(read_lines(spark, table_path(tables_dir, "point_lines")), dims), target)
    return accepted_points(spark.read.parquet(path))


def refine_clustering(spark: SparkSession, tables_dir: str, k: int = 6, dims: int = 2, max_iter: int = 20,
                      out_dir: str | None = None) -> DataFrame:
    """Repair the given clustering by k-means from its own centers; returns how many points moved between which clusters.

    The refined table, one row per point with its old and new label, is written to ``out_dir``.
    """
    outcomes = labeled_point_outcomes(read_lines(spark, table_path(tables_dir, "labeled_point_lines")), k, dims)
    refined = km.refine_clustering(accepted_labeled_points(outcomes), dims, max_iter)
    return km.label_moves(spark.read.parquet(sinks.write_snapshot(refined, _target(spark, out_dir, "refined_points"))))


def pickup_hotspots(spark: SparkSession, tables_dir: str, radius: float = 0.0100005, parts: int = 500, k: int = 6,
                    out_dir: str | None = None) -> DataFrame:
    """``(point_id, dense, hotspot)``: where pickups crowd, found from their positions alone; strays have no hot spot.

    The table of hot spots, with the pickups and mean position of each, is written to ``out_dir``.
    """
    outcomes = labeled_point_outcomes(read_lines(spark, table_path(tables_dir, "labeled_point_lines")), k, dims=2)
    found = find_hotspots(accepted_labeled_points(outcomes), radius, parts)
    sinks.write_snapshot(hotspot_summary(found), _target(spark, out_dir, "hotspots"))
    return found.select("point_id", "dense", "hotspot")


def quarantine_summary(spark: SparkSession, tables_dir: str, k: int = 6, labeled_dims: int = 2,
                       point_dims: int = 7) -> DataFrame:
    """Rejected lines per (table, file, reason) across the three validating landing jobs."""
    parts = [
        ("review_lines", review_outcomes(read_lines(spark, table_path(tables_dir, "review_lines"),
                                                    extra_columns=("received_at",)))),
        ("labeled_point_lines", labeled_point_outcomes(read_lines(spark, table_path(tables_dir, "labeled_point_lines")),
                                                       k, labeled_dims)),
        ("point_lines", point_outcomes(read_lines(spark, table_path(tables_dir, "point_lines")), point_dims)),
    ]
    rejected = None
    for name, outcomes in parts:
        q = quarantine(outcomes).select(F.lit(name).alias("table_name"), "file_name", "reason", "line_no")
        rejected = q if rejected is None else rejected.unionByName(q)
    return rejected.groupBy("table_name", "file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))



def late_reviews(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per landing day: reviews with a review time, and those that arrived more than ``days`` days
    after it. Late rows move user means after the fact, so their share sizes the reprocessing a
    streaming top-products job must absorb.

    Returns ``(landing_date, n_reviews, n_late, late_share)``; reviews without a review time or
    an arrival time are not counted.
    """
    lines = read_lines(spark, table_path(tables_dir, "review_lines"), extra_columns=("received_at",))
    reviews = accepted_reviews(review_outcomes(lines)).where(
        F.col("review_time").isNotNull() & F.col("received_at").isNotNull())
    late = F.col("received_at") > F.col("review_time") + F.make_interval(days=F.lit(days))
    per_day = reviews.groupBy(F.to_date("received_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(late).cast("long").alias("n_late"))
    return per_day.select("landing_date", "n_reviews", "n_late",
                          (F.col("n_late") / F.col("n_reviews")).alias("late_share"))


def review_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed review file: lines, and lines repeating word for word a line that arrived
    earlier (a lower line id) anywhere in the table, a sign of re-delivered data.

    Of a file's lines, those are new that are the first arrival of their text; all others repeat one.
    Returns ``(file_name, n_lines, n_repeats)``.
    """
    lines = read_lines(spark, table_path(tables_dir, "review_lines"))
    new = (lines.groupBy("line").agg(F.min_by("file_name", "line_id").alias("file_name"))
           .groupBy("file_name").agg(F.count("*").alias("n_new")))
    counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return (counts.join(new, "file_name", "left")
            .select("file_name", "n_lines", (F.col("n_lines") - F.coalesce("n_new", F.lit(0))).alias("n_repeats")))


# Reference SQL (DuckDB dialect) over the landing views: the same classification of every line
# into an accepted row or a quarantine reason, written with string_split and regular expressions.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NUMBER = r"'[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)'"

REVIEW_CLASSIFICATION_SQL = rf"""
WITH t AS (SELECT *, regexp_replace(line, '\r$', '') AS text FROM review_lines),
     f AS (SELECT *, CASE WHEN text = '' THEN ['']
                          WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS fields FROM t)
SELECT line_id, file_name, line_no, line, received_at::TIMESTAMP AS received_at,
       fields[1] AS product_id, fields[2] AS user_id, TRY_CAST({_TRIM.format(x='fields[3]')} AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN make_timestamp(TRY_CAST(fields[4] AS BIGINT) * 1000000) END AS review_time,
       CASE WHEN regexp_full_match(text, '[\x00-\x20]*') THEN 'empty'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match({_TRIM.format(x='fields[3]')}, {_NUMBER}) THEN 'bad_rating' END AS reason
FROM f
"""

INGEST_REVIEWS_SQL = f"""
SELECT line_id, file_name, line_no, product_id, user_id, rating, review_time, received_at
FROM ({REVIEW_CLASSIFICATION_SQL}) WHERE reason IS NULL
"""

INGEST_DOCUMENTS_SQL = r"""
SELECT line_id AS doc_id, file_name, line_no, text,
       len(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(text, ' '), ' ') END)::BIGINT AS n_tokens
FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM doc_lines)
"""


def _labeled_outcomes_sql() -> str:
    from sparkwright.plans.clustering import LABELED_CLASSIFIED_SQL
    return f"""
SELECT *, CASE WHEN features IS NULL THEN 'unparsable' WHEN len(features) <> 2 THEN 'bad_dims'
               WHEN cluster < 0 OR cluster >= 6 THEN 'bad_label' END AS reason
FROM ({LABELED_CLASSIFIED_SQL})
"""


def _point_outcomes_sql() -> str:
    from sparkwright.plans.clustering import POINTS_CLASSIFIED_SQL
    return f"""
SELECT *, CASE WHEN features IS NULL THEN 'unparsable' WHEN len(features) <> 7 THEN 'bad_dims' END AS reason
FROM ({POINTS_CLASSIFIED_SQL})
"""


INGEST_LABELED_POINTS_SQL = f"""
SELECT line_id AS point_id, file_name, features, cluster FROM ({_labeled_outcomes_sql()}) WHERE reason IS NULL
"""

INGEST_POINTS_SQL = f"SELECT line_id AS point_id, file_name, features FROM ({_point_outcomes_sql()}) WHERE reason IS NULL"

QUARANTINE_SUMMARY_SQL = f"""
SELECT table_name, file_name, reason, count(*)::BIGINT AS n_lines, min(line_no)::INTEGER AS first_line_no
FROM (SELECT 'review_lines' AS table_name, file_name, reason, line_no FROM ({REVIEW_CLASSIFICATION_SQL}) WHERE reason IS NOT NULL
      UNION ALL
      SELECT 'labeled_point_lines', file_name, reason, line_no FROM ({_labeled_outcomes_sql()}) WHERE reason IS NOT NULL
      UNION ALL
      SELECT 'point_lines', file_name, reason, line_no FROM ({_point_outcomes_sql()}) WHERE reason IS NOT NULL)
GROUP BY table_name, file_name, reason
"""

LATE_REVIEWS_SQL = f"""
SELECT received_at::DATE AS landing_date, count(*)::BIGINT AS n_reviews,
       count(*) FILTER (WHERE received_at > review_time + INTERVAL 30 DAY)::BIGINT AS n_late,
       (count(*) FILTER (WHERE received_at > review_time + INTERVAL 30 DAY))::DOUBLE / count(*) AS late_share
FROM ({INGEST_REVIEWS_SQL}) WHERE review_time IS NOT NULL AND received_at IS NOT NULL
GROUP BY 1
"""

REVIEW_REDELIVERY_SQL = """
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE arrival > 1)::BIGINT AS n_repeats
FROM (SELECT file_name, row_number() OVER (PARTITION BY line ORDER BY line_id) AS arrival FROM review_lines)
GROUP BY file_name
"""
