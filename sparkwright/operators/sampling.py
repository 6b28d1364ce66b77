"""Cluster sizes and reproducible per-cluster (stratified) sampling of a clustering.

A clustering is ``(point_id, features, cluster)`` with labels in ``[0, k)``. The per-cluster
tables have at most ``k`` rows, a bound set by the caller, so they are the only tables broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.hashing import md5_uniform


def check_labels(clustering: DataFrame, k: int | None, cluster: str = "cluster") -> DataFrame:
    """``clustering`` unchanged, except that a label outside ``[0, k)`` fails the job."""
    if k is None:
        return clustering
    label = F.col(cluster)
    bad = label.isNull() | (label < 0) | (label >= k)
    message = F.concat(F.lit(f"cluster label outside [0, {k}): "), F.coalesce(label.cast("string"), F.lit("NULL")))
    return clustering.withColumn(cluster, F.when(bad, F.raise_error(message)).otherwise(label))


def cluster_sizes(clustering: DataFrame, k: int | None = None) -> DataFrame:
    """``(cluster, size)`` for every label in ``[0, k)``, zero-filled; labels present if no ``k``."""
    counts = check_labels(clustering, k).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    if k is None:
        return counts
    labels = clustering.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster"))
    return (labels.join(F.broadcast(counts), "cluster", "left")
            .select("cluster", F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def fraction_for(size: Column | int, t: int) -> Column:
    """Fraction to keep so that a cluster of ``size`` points yields about ``t`` of them."""
    size = F.lit(size) if isinstance(size, int) else size
    if t <= 0:
        return F.lit(0.0)
    return F.when(size == 0, F.lit(1.0)).otherwise(F.least(F.lit(float(t)) / size, F.lit(1.0)))


def sampling_fractions(sizes: DataFrame, t: int) -> DataFrame:
    """``(cluster, size, fraction)`` with ``fraction = min(t / size, 1)``; 1 for an empty cluster."""
    return sizes.select("cluster", "size", fraction_for(F.col("size"), t).alias("fraction"))


def with_cluster_size(clustering: DataFrame, t: int | None = None, k: int | None = None) -> DataFrame:
    """``(point_id, cluster, size, denom)`` with ``denom = min(t, size)``."""
    sizes = cluster_sizes(clustering, k)
    denom = F.least(F.lit(t).cast("long"), F.col("size")) if t is not None else F.col("size")
    return (check_labels(clustering, k).join(F.broadcast(sizes), "cluster")
            .select("point_id", "cluster", "size", denom.alias("denom")))


def sample_key(seed: int, point_id: str = "point_id") -> Column:
    """The uniform number in [0, 1) that decides whether a point is sampled."""
    return md5_uniform(seed, F.col(point_id))


def stratified_sample(clustering: DataFrame, t: int, seed: int = 42, k: int | None = None) -> DataFrame:
    """Points kept independently with their cluster's fraction: about ``t`` per cluster.

    Whether a point is kept depends only on its id, its cluster's size and the seed, so the sample
    is the same whatever the partitioning and whichever task computes it.
    """
    fractions = sampling_fractions(cluster_sizes(clustering, k), t).select("cluster", "fraction")
    columns = clustering.columns
    return (clustering.join(F.broadcast(fractions), "cluster")
            .where(sample_key(seed) < F.col("fraction")).select(*columns))


def in_sample(seed: int, fractions: Sequence[float], cluster: str = "cluster") -> Column:
    """Sampling test for fractions already known on the driver (one per label), without a join."""
    return sample_key(seed) < F.coalesce(F.get(F.lit([float(f) for f in fractions]), F.col(cluster)), F.lit(0.0))
