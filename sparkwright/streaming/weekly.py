"""The most reviewed products of each week, kept current while review files arrive in order of their day.

Files carry the day they landed in their name. A review counts if its file lands less than ``wait_days``
after the end of its week. Each micro-batch adds its reviews to the counts of the weeks still open, which
the batch before it wrote, and writes them anew; of a week that no later file can change, only the top
products are written, and its counts are forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright import sinks
from sparkwright.plans.ingest import REVIEW_COLUMNS, accepted_reviews, review_outcomes
from sparkwright.sources.lines import REVIEW_LINES_SCHEMA
from sparkwright.streaming.runner import read_line_stream, start

WEEKS_SCHEMA = "week_start date, product_id string, n_reviews long, total double, closed boolean"
LATE_SCHEMA = ("line_id long, file_name string, line_no int, product_id string, user_id string, rating double, review_time timestamp, "
               "received_at timestamp, week_start date")


def landing_day(file_name: Column) -> Column:
    """The date ``YYYY/MM/DD`` in a file's name, null if it has none."""
    return F.to_date(F.try_to_timestamp(F.regexp_extract(file_name, r"(\d{4}/\d\d/\d\d)", 1), F.lit("yyyy/MM/dd")))


def closes(wait_days: int) -> Column:
    """The first landing day whose reviews come too late for the week."""
    return F.date_add("week_start", 7 + wait_days)


def top_of_weeks(counts: DataFrame, n: int) -> DataFrame:
    """``counts`` of the ``n`` most reviewed products of each week, with their ``rank``."""
    order = Window.partitionBy("week_start").orderBy(F.desc("n_reviews"), "product_id")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def start_weekly_top(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, n: int = 10, wait_days: int = 30,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) the weekly top ``n``; late reviews are written to ``out_dir/late``.

    Reviews without a time take no part. Files must land in order of their day; those of one day may come in any order.
    """
    weeks_dir, late_dir = f"{out_dir}/weeks", f"{out_dir}/late"
    reviews = (accepted_reviews(review_outcomes(read_line_stream(spark, landing, REVIEW_LINES_SCHEMA, max_files_per_trigger)))
               .where(F.col("review_time").isNotNull())
               .withColumn("week_start", F.to_date(F.date_trunc("week", "review_time"))).withColumn("landed", landing_day(F.col("file_name"))))

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        late = F.coalesce(F.col("landed") >= closes(wait_days), F.lit(False))
        batch = batch.persist()
        try:
            today = batch.agg(F.max("landed")).first()[0]
            sinks.write_batch(batch.where(late).select(*REVIEW_COLUMNS, "week_start"), late_dir, batch_id)
            counts = (batch.where(~late).select("week_start", "product_id", F.lit(1).cast("long").alias("n_reviews"), F.col("rating").alias("total"))
                      .unionByName(open_weeks(session, weeks_dir)).groupBy("week_start", "product_id")
                      .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("total").alias("total"))
                      .withColumn("closed", F.coalesce(F.lit(today) >= closes(wait_days), F.lit(False))))
            done = top_of_weeks(counts.where("closed"), n).drop("rank")
            sinks.write_batch(counts.where("not closed").unionByName(done), weeks_dir, batch_id)
        finally:
            batch.unpersist()

    return start(reviews, add, checkpoint_dir, trigger=trigger)


def open_weeks(spark: SparkSession, weeks_dir: str) -> DataFrame:
    """Counts of the weeks that later files may change, as of the last committed micro-batch."""
    newest = sinks.newest_batch(spark, weeks_dir)
    rows = spark.read.schema(WEEKS_SCHEMA).parquet(newest[1]) if newest else spark.createDataFrame([], WEEKS_SCHEMA)
    return rows.where("not closed").drop("closed")


def weekly_top(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """``(week_start, rank, product_id, n_reviews, mean_rating)`` of all weeks so far, closed ones included."""
    closed = sinks.read_batches(spark, f"{out_dir}/weeks", WEEKS_SCHEMA).where("closed").select("week_start", "product_id", "n_reviews", "total")
    return (top_of_weeks(closed.unionByName(open_weeks(spark, f"{out_dir}/weeks")), n)
            .select("week_start", "rank", "product_id", "n_reviews", (F.col("total") / F.col("n_reviews")).alias("mean_rating")))


def late_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reviews that came too late for their week."""
    return sinks.read_batches(spark, f"{out_dir}/late", LATE_SCHEMA).select(*REVIEW_COLUMNS, "week_start")
