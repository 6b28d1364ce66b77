"""Output tables that are replaced or appended without deleting anything.

* A **snapshot table** is a folder of complete versions ``snapshot=<version>``. A run writes a new
  version; readers see the newest committed one (Spark's ``_SUCCESS`` marker), so rerunning a job
  replaces the table's contents, and a reader never sees a half-written version.
* A **batch table** collects the output of micro-batches, ``batch_id=<n>/attempt=<id>``. Writing
  batch ``n`` again after a restart is a no-op once one attempt has committed, so a replayed
  batch is neither lost nor counted twice; an attempt that died half-way is ignored.
* A batch table of changes, whose newest row per key counts, is **folded** now and then: the newest
  rows so far go to ``folded/batch_id=<n>``, and readers start from there.

Paths go through the Hadoop file system of the session, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
FOLD_EVERY = 20  # micro-batches of changes that a reader goes through at most


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p.suffix("/" + SUCCESS))


def new_version() -> str:
    """Sortable, unique version name: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the snapshot table; returns the version's path."""
    path = f"{table_dir}/snapshot={new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    for name in reversed(_children(spark, table_dir, "snapshot=")):
        path = f"{table_dir}/{name}"
        if _committed(spark, path):
            return path
    return None


def read_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a snapshot table (empty with ``schema`` if none yet)."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot in {table_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(name.removeprefix("batch_id=")) for name in _children(spark, table_dir, "batch_id="))


def _committed_attempt(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    batch_dir = f"{table_dir}/batch_id={batch_id}"
    attempts = (f"{batch_dir}/{attempt}" for attempt in _children(spark, batch_dir, "attempt="))
    return next((path for path in attempts if _committed(spark, path)), None)


def newest_batch(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Id and path of the last committed batch."""
    for batch_id in reversed(_batch_ids(spark, table_dir)):
        if path := _committed_attempt(spark, table_dir, batch_id):
            return batch_id, path
    return None


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write the output of micro-batch ``batch_id`` once; False when it was already committed.

    A committed batch is still run, without output: a streaming query commits the state of its
    aggregates only as their rows are read.
    """
    spark = df.sparkSession
    if _committed_attempt(spark, table_dir, batch_id):
        df.write.format("noop").mode("overwrite").save()
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/batch_id={batch_id}/attempt={new_version()}")
    return True


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """All committed batches later than ``after`` in one scan, with ``batch_id`` (and ``attempt``) from the folder names.

    ``schema`` describes the rows without those columns and is used while no batch exists yet.
    """
    attempts = (_committed_attempt(spark, table_dir, n) for n in _batch_ids(spark, table_dir) if n > after)
    paths = [path for path in attempts if path]
    if not paths:
        return (spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))
                .withColumn("attempt", F.lit("")))
    return spark.read.option("basePath", table_dir).parquet(*paths)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """The newest row of each key of a batch table of changes."""
    folded = newest_batch(spark, f"{table_dir}/folded")
    changes = read_batches(spark, table_dir, schema, folded[0] if folded else -1).select(*schema.names, "batch_id")
    if folded:
        changes = changes.union(spark.read.schema(schema).parquet(folded[1]).select(*schema.names, F.lit(folded[0])))
    values = F.struct(*[c for c in schema.names if c not in keys])
    return changes.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("newest")).select(*keys, "newest.*")


def fold_batches(spark: SparkSession, table_dir: str, schema: T.StructType, keys: tuple[str, ...], batch_id: int) -> None:
    """Every ``FOLD_EVERY`` batches, write the newest row of each key up to ``batch_id``, the last batch written."""
    if (batch_id + 1) % FOLD_EVERY == 0:
        write_batch(read_latest(spark, table_dir, schema, keys), f"{table_dir}/folded", batch_id)
