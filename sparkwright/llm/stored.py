"""Intermediate tables in the shared folder, and joins with tables of measured size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import shared_dir

BROADCAST_ROWS = 200_000  # most rows of a narrow table that are sent whole to every task


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python 8 MB of rows at a time instead of Spark's 64 MB, unless the session has a size of its own."""
    if spark.conf.get(BATCH_BYTES).removesuffix("b") == str(64 << 20):
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    What follows starts from files every executor can reach, so a lost executor costs no earlier
    step, and several readers share one computation. The files stay until the shared folder is cleaned.
    """
    use_small_batches(df.sparkSession)
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored narrow table, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
