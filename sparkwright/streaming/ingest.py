"""Incremental landing of review files, run after run.

Each run is a Structured Streaming query with an ``availableNow`` trigger over the landing
folder: the file source's log in the checkpoint records which files were already ingested, so a
run reads only files that landed since the last one, a run with no new files does nothing, and a
run stopped half-way resumes from its last committed micro-batch. Each micro-batch writes its
reviews and quarantined lines together, once, to the batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkwright import sinks
from sparkwright.plans.ingest import accepted_reviews, quarantine, review_outcomes
from sparkwright.sources.lines import REVIEW_LINES_SCHEMA
from sparkwright.streaming.runner import batch_writer, read_line_stream, run_available, start

OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("review_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def start_review_ingest(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    lines = read_line_stream(spark, landing, REVIEW_LINES_SCHEMA, max_files_per_trigger)
    return start(review_outcomes(lines), batch_writer(table_dir), checkpoint_dir, trigger=trigger)


def ingest_new_files(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One run: ingest every file that landed since the previous run, then return."""
    return run_available(start_review_ingest(spark, landing, table_dir, checkpoint_dir, max_files_per_trigger))


def review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The review table as of the last committed micro-batch."""
    return accepted_reviews(sinks.read_batches(spark, table_dir, OUTCOME_SCHEMA))


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return quarantine(sinks.read_batches(spark, table_dir, OUTCOME_SCHEMA))


def ingested_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(file_name, n_lines)`` of the files ingested so far."""
    rows = sinks.read_batches(spark, table_dir, OUTCOME_SCHEMA)
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
