"""Cluster centers that follow a stream of point files, older points fading with every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright import sinks
from sparkwright.operators.clustering import Centers, round_stats_many
from sparkwright.plans.ingest import ACCEPTED, QUARANTINE_COLUMNS, point_outcomes, quarantine
from sparkwright.streaming.runner import read_line_stream, start

CENTERS_SCHEMA = "cluster int, center array<double>, weight double, n_points long"

State = list[tuple[int, list[float], float, int]]  # the rows of CENTERS_SCHEMA


def follow(state: State, stats: dict, fade: float) -> State:
    """The centers after one file, given count ``n`` and sums ``s0..`` of the points nearest to each.

    A center moves to the mean of its new points and of all before, whose weight has faded once more.
    """
    moved = []
    for cluster, center, weight, n_points in state:
        old, new = fade * weight, stats.get(cluster)
        if new:
            center = [(old * x + new[f"s{i}"]) / (old + new["n"]) for i, x in enumerate(center)]
        n = new["n"] if new else 0
        moved.append((cluster, center, old + n, n_points + n))
    return moved


def start_centers(spark: SparkSession, landing: str, centers: Centers, out_dir: str, checkpoint_dir: str, fade: float = 0.9,
                  max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) moving ``centers`` with the files landing under ``landing``.

    Every file is one step, in order of the files' lowest line ids. Lines that do not parse or have another dimension
    go to ``out_dir/set_aside``. The driver holds the centers and the names of the files of a micro-batch only.
    """
    outcomes = point_outcomes(read_line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger), len(centers[0]))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            sinks.write_batch(quarantine(batch), f"{out_dir}/set_aside", batch_id)
            state = [tuple(r) for r in current_centers(session, out_dir).collect()] or [(j, c, 0.0, 0) for j, c in enumerate(centers)]
            for file in batch.groupBy("file_name").agg(F.min("line_id").alias("first")).orderBy("first").collect():
                points = batch.where(F.col("file_name").eqNullSafe(F.lit(file["file_name"])) & (F.col("outcome") == ACCEPTED))
                state = follow(state, round_stats_many(points, [[center for _, center, _, _ in state]])[0], fade)
            sinks.write_batch(session.createDataFrame(state, CENTERS_SCHEMA), f"{out_dir}/centers", batch_id)
        finally:
            batch.unpersist()

    return start(outcomes, update, checkpoint_dir, trigger=trigger)


def current_centers(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(cluster, center, weight, n_points)`` after the last committed micro-batch."""
    newest = sinks.newest_batch(spark, f"{out_dir}/centers")
    rows = spark.read.schema(CENTERS_SCHEMA).parquet(newest[1]) if newest else spark.createDataFrame([], CENTERS_SCHEMA)
    return rows.orderBy("cluster")


def set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that were no points of the centers' dimension, with the reason."""
    schema = "line_id long, file_name string, line_no int, line string, reason string"
    return sinks.read_batches(spark, f"{out_dir}/set_aside", schema).select(*QUARANTINE_COLUMNS)
