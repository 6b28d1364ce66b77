"""Labelling landed point lines with their nearest fixed center as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkwright import sinks
from sparkwright.functions.vectors import nearest_center
from sparkwright.plans.ingest import ACCEPTED, QUARANTINED, point_outcomes
from sparkwright.streaming.runner import batch_writer, read_line_stream, start

OUTPUT_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def labelled(outcomes: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Accepted points with ``cluster`` and ``dist``; set-aside lines keep their reason."""
    near = nearest_center(F.col("features"), centers)
    ok = F.col("outcome") == ACCEPTED
    return outcomes.select(
        "outcome", F.col("line_id").alias("point_id"),
        F.when(ok, near.getField("cluster")).alias("cluster"), F.when(ok, near.getField("dist")).alias("dist"),
        "file_name", "line_no", "line", "reason")


def start_assign_clusters(spark: SparkSession, landing: str, centers: Sequence[Sequence[float]], out_dir: str,
                          checkpoint_dir: str, dims: int = 7, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) labelling; lines that do not parse or have another dimension are set aside."""
    outcomes = point_outcomes(read_line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger), dims)
    return start(labelled(outcomes, centers), batch_writer(out_dir), checkpoint_dir, trigger=trigger)


def assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(point_id, cluster, dist)`` of every point labelled so far."""
    rows = sinks.read_batches(spark, out_dir, OUTPUT_SCHEMA)
    return rows.where(F.col("outcome") == ACCEPTED).select("point_id", "cluster", "dist")


def set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = sinks.read_batches(spark, out_dir, OUTPUT_SCHEMA)
    return rows.where(F.col("outcome") == QUARANTINED).select(
        F.col("point_id").alias("line_id"), "file_name", "line_no", "line", "reason")
