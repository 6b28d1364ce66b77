"""Sample-based and exact silhouette scores of a clustering, without pairing points.

For point p of cluster c, with ``S_j`` the sampled points of cluster j, ``n_j`` its full size:

    d_j(p) = (sum over q in S_j of ||p - q||^2) / divisor_j      (0 when S_j is empty)
    a = d_c(p),  b = min over j != c of d_j(p),  s = (b - a) / max(a, b)

The divisor is ``min(t, n_j)`` (expected sample size), the drawn count ``m_j``, or ``n_j`` for the
exact score where every point is "sampled". Because the distance is squared, the inner sum has a
closed form in the sample's count ``m_j``, mean ``mu_j`` and scatter ``SSE_j``:

    sum over q in S_j of ||p - q||^2 = m_j * ||p - mu_j||^2 + SSE_j

so scoring costs O(n * k * d) instead of O(n * |S| * d), and what reaches every task is k
per-cluster summaries (bounded by the caller's k and the dimension). Summaries and scores are
computed with numpy on Arrow batches, whose cost grows with the coordinates only. The centered form is used because expanding it cancels badly when
coordinates are large compared with the spread of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.hashing import md5_uniform
from sparkwright.functions.point_batches import (GROUPS_SCHEMA, add_points, group_rows, label_groups, merge_groups, point_matrix, small_batches,
                                                 squared_distances)
from sparkwright.operators.sampling import check_labels, in_sample


@dataclass(frozen=True)
class Moments:
    """Count, per-coordinate mean and scatter (sum of squared distances to the mean) of a cluster."""
    count: int
    mean: tuple[float, ...]
    sse: float


@dataclass(frozen=True)
class ClusterSummary:
    """What scoring needs to know about a clustering, computed by two small aggregations."""
    k: int
    dims: int
    t: int | None
    seed: int
    sizes: tuple[int, ...]
    fractions: tuple[float, ...]
    drawn: dict  # cluster -> Moments of the sampled points

    @property
    def defined(self) -> bool:
        """False when the score is undefined: one cluster, or a label in [0, k) with no point."""
        return self.k > 1 and all(n > 0 for n in self.sizes)

    def drawn_count(self, j: int) -> int:
        m = self.drawn.get(j)
        return m.count if m else 0


def cluster_dimensions(clustering: DataFrame, k: int) -> tuple[tuple[int, ...], int]:
    """Sizes of labels ``0..k-1`` and the common dimension; labels outside fail the job."""
    rows = (check_labels(clustering, k).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.size("features")).alias("lo"),
                 F.max(F.size("features")).alias("hi"))
            .collect())
    sizes = [0] * k
    dims = set()
    for r in rows:
        sizes[r["cluster"]] = r["n"]
        dims.update({r["lo"], r["hi"]})
    if len(dims) > 1:
        raise ValueError(f"points of unequal dimension: {sorted(dims)}")
    return tuple(sizes), (dims.pop() if dims else 0)


def cluster_moments(points: DataFrame, dims: int, cluster: str = "cluster") -> dict:
    """``{cluster: Moments}`` of ``points``; at most k rows reach the driver."""
    return {r["key"]: Moments(r["n"], tuple(r["mean"]), r["sse"]) for r in label_groups(points, dims, cluster).collect()}


def summarize(clustering: DataFrame, k: int, t: int | None, seed: int = 42,
              sample: DataFrame | None = None) -> ClusterSummary:
    """Sizes, sampling fractions and sample moments. ``t=None`` samples every point.

    ``sample`` replaces the hash sample with given points (a subset of the clustering); the
    divisors still use ``t`` and the full cluster sizes.
    """
    sizes, dims = cluster_dimensions(clustering, k)
    if sample is not None:
        fractions = tuple(1.0 for _ in sizes)
    elif t is None:
        fractions = tuple(1.0 for _ in sizes)
        sample = clustering
    else:
        fractions = tuple(0.0 if t <= 0 else (1.0 if n == 0 else min(t / n, 1.0)) for n in sizes)
        sample = clustering.where(in_sample(seed, fractions))
    drawn = cluster_moments(sample, dims) if dims else {}
    return ClusterSummary(k, dims, t, seed, sizes, fractions, drawn)


def _divisor(summary: ClusterSummary, j: int, denominator: str) -> float:
    n = summary.sizes[j]
    if denominator == "actual":
        return float(summary.drawn_count(j))
    if summary.t is None or denominator == "size":
        return float(n)
    return float(min(summary.t, n))


def _weights(summary: ClusterSummary, divisors: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, weights and offsets with which ``weight * ||p - mean||^2 + offset`` is a point's distance sum over the divisor.

    A cluster without sampled points or with divisor 0 has distance 0.
    """
    means, weights, offsets = np.zeros((summary.k, summary.dims)), np.zeros(summary.k), np.zeros(summary.k)
    for j, divisor in enumerate(divisors):
        m = summary.drawn.get(j)
        if m is not None and m.count and divisor:
            means[j], weights[j], offsets[j] = m.mean, m.count / divisor, m.sse / divisor
    return means, weights, offsets


def score_points(clustering: DataFrame, summary: ClusterSummary, denominator: str = "expected",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``(point_id, cluster, a, b, s, *keep)`` for every row of ``clustering``.

    ``b`` and ``s`` are NULL with a single cluster; ``s`` is NULL when ``a = b = 0``.
    """
    means, weights, offsets = _weights(summary, [_divisor(summary, j, denominator) for j in range(summary.k)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, summary.dims):
            d = weights * squared_distances(point_matrix(batch.column("features"), summary.dims), means) + offsets
            a, b, s = scores(d, batch.column("cluster").to_numpy())
            parts = [pa.array(x, pa.float64(), from_pandas=True) for x in (a, b, s)]
            yield pa.record_batch([batch.column("point_id"), batch.column("cluster"), *parts, *[batch.column(c) for c in keep]],
                                  names=["point_id", "cluster", "a", "b", "s", *keep])

    rows = check_labels(clustering, summary.k).select("point_id", "cluster", *keep, "features")
    fields = {f.name: f for f in rows.schema}
    schema = T.StructType([fields["point_id"], fields["cluster"], *[T.StructField(c, T.DoubleType()) for c in "abs"], *[fields[c] for c in keep]])
    return rows.mapInArrow(score, schema)


def scores(d: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a``, ``b`` and ``s`` of points from their distances ``d`` to all clusters; NaN where undefined."""
    rows = np.arange(len(d))
    a = d[rows, label]
    if d.shape[1] < 2:
        return a, np.full(len(d), np.nan), np.full(len(d), np.nan)
    others = d.copy()
    others[rows, label] = np.inf
    b = others.min(axis=1)
    top = np.maximum(a, b)
    return a, b, np.divide(b - a, top, out=np.full(len(d), np.nan), where=top != 0)


def sampled_flag(summary: ClusterSummary) -> Column:
    if summary.t is None:
        return F.lit(True)
    return in_sample(summary.seed, summary.fractions)


def point_silhouette(clustering: DataFrame, k: int, t: int | None = None, seed: int = 42) -> DataFrame:
    """Sample-based silhouette of every point, divisors ``min(t, n_j)``."""
    return score_points(clustering, summarize(clustering, k, t, seed))


def mean_score(scores: DataFrame, summary: ClusterSummary) -> DataFrame:
    """``(silhouette, n_points)``: mean of ``s``, NULL if undefined or any ``s`` is NULL."""
    agg = scores.agg(F.avg("s").alias("mean"), F.count(F.lit(1)).alias("n"), F.count("s").alias("n_s"))
    ok = F.lit(summary.defined) & (F.col("n_s") == F.col("n"))
    return agg.select(F.when(ok, F.col("mean")).alias("silhouette"), F.col("n").cast("long").alias("n_points"))


def approx_silhouette(clustering: DataFrame, k: int, t: int | None = None, seed: int = 42,
                      summary: ClusterSummary | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Mean sample-based silhouette over all points; exact when ``t`` covers every cluster."""
    summary = summary or summarize(clustering, k, t, seed, sample)
    return mean_score(score_points(clustering, summary), summary)


def sample_silhouette(clustering: DataFrame, k: int, t: int, seed: int = 42, denominator: str = "expected",
                      summary: ClusterSummary | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Mean silhouette over the sampled points only, scored against the same sample.

    ``denominator='expected'`` divides by ``min(t, n_j)`` from the full data, ``'actual'`` by the
    number of points drawn from each cluster (the sample's own silhouette).
    """
    summary = summary or summarize(clustering, k, t, seed, sample)
    sampled = sample if sample is not None else clustering.where(sampled_flag(summary))
    return mean_score(score_points(sampled, summary, denominator), summary)


def exact_silhouette(clustering: DataFrame, k: int) -> DataFrame:
    """Silhouette over all pairs (squared distances, own point included), from full-data moments."""
    summary = summarize(clustering, k, None)
    return mean_score(score_points(clustering, summary, "size"), summary)


def silhouette_per_cluster(clustering: DataFrame, k: int, t: int | None = None, seed: int = 42) -> DataFrame:
    """``(cluster, size, n_sampled, silhouette)`` for every label in ``0..k-1``."""
    summary = summarize(clustering, k, t, seed)
    scored = score_points(clustering.withColumn("sampled", sampled_flag(summary)), summary, keep=("sampled",))
    per = scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("sampled").alias("n_sampled"),
        F.avg("s").alias("mean"), F.count("s").alias("n_s"))
    labels = clustering.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster"))
    full = labels.join(F.broadcast(per), "cluster", "left")
    ok = (F.col("size") > 0) & (F.col("n_s") == F.col("size"))
    return full.select("cluster", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.coalesce("n_sampled", F.lit(0)).cast("long").alias("n_sampled"),
                       F.when(ok, F.col("mean")).alias("silhouette"))


def cluster_distance_sums(clustering: DataFrame, k: int, t: int, seed: int = 42) -> DataFrame:
    """``(point_id, cluster, target_cluster, dist_sum)``: k rows per point, sums over the sample."""
    summary = summarize(clustering, k, t, seed)
    means, weights, offsets = _weights(summary, [1.0] * k)
    targets = np.arange(k, dtype=np.int32)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max(summary.dims, k)):
            d = weights * squared_distances(point_matrix(batch.column("features"), summary.dims), means) + offsets
            copies = np.repeat(np.arange(len(d)), k)
            yield pa.record_batch([batch.column("point_id").take(pa.array(copies)), batch.column("cluster").take(pa.array(copies)),
                                   np.tile(targets, len(d)), d.ravel()], names=["point_id", "cluster", "target_cluster", "dist_sum"])

    rows = check_labels(clustering, k).select("point_id", "cluster", "features")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("target_cluster", T.IntegerType()), T.StructField("dist_sum", T.DoubleType())])
    return rows.mapInArrow(sums, schema)


def approx_silhouette_many(points: DataFrame, models: list, sizes: list, ts: list, seed: int = 42) -> list:
    """Approximate silhouette of the nearest-center labelling of each of several models.

    ``models[m]`` is a list of centers, ``sizes[m]`` the point count of each of its clusters and
    ``ts[m]`` its expected sample size per cluster. Two passes serve all models: the moments of
    each model's hash sample, then the scores. Returns one value per model (None when undefined).
    """
    dims, n_models = len(models[0][0]), len(models)
    fractions = [np.array([0.0 if t <= 0 else (1.0 if n == 0 else min(t / n, 1.0)) for n in sz]) for t, sz in zip(ts, sizes)]
    centers = [np.asarray(c, dtype=np.float64).reshape(len(c), dims) for c in models]
    width = max(map(len, models))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        for batch in small_batches(batches, dims):
            x, u = point_matrix(batch.column(0), dims), batch.column(1).to_numpy()
            for m in range(n_models):
                label = squared_distances(x, centers[m]).argmin(axis=1)
                inside = u < fractions[m][label]
                if inside.any():
                    add_points(groups, x[inside], m * width + label[inside])
        yield group_rows(groups)

    # A point above every fraction is in no model's sample, so most go before they are labelled.
    largest = float(max(f.max() for f in fractions))
    drawable = points.select("features", md5_uniform(seed, F.col("point_id")).alias("u")).where(F.col("u") < largest)
    drawn: list[dict] = [{} for _ in models]
    for r in merge_groups(drawable.mapInArrow(sampled, GROUPS_SCHEMA)).collect():
        drawn[r["key"] // width][r["key"] % width] = Moments(r["n"], tuple(r["mean"]), r["sse"])

    # d_j(p) = w_j * ||p - mu_j||^2 + c_j with w_j = m_j / divisor_j and c_j = SSE_j / divisor_j.
    means, weights, offsets = [], [], []
    for m, centers in enumerate(models):
        mu, w, c = [], [], []
        for j in range(len(centers)):
            mo, div = drawn[m].get(j), float(min(ts[m], sizes[m][j]))
            ok = mo is not None and mo.count > 0 and div > 0
            mu.append(list(mo.mean) if ok else [0.0] * dims)
            w.append(mo.count / div if ok else 0.0)
            c.append(mo.sse / div if ok else 0.0)
        means.append(mu)
        weights.append(w)
        offsets.append(c)
    schema = T.StructType([T.StructField("m", T.IntegerType()), T.StructField("total", T.DoubleType()),
                           T.StructField("n", T.LongType()), T.StructField("n_s", T.LongType())])
    scored = points.select("features").mapInArrow(
        _score_sums(models, means, weights, offsets, dims), schema)
    result: list = [None] * n_models
    for r in scored.groupBy("m").agg(F.sum("total").alias("total"), F.sum("n").alias("n"),
                                     F.sum("n_s").alias("n_s")).collect():
        m = r["m"]
        defined = len(models[m]) > 1 and all(n > 0 for n in sizes[m])
        result[m] = r["total"] / r["n_s"] if defined and r["n_s"] == r["n"] and r["n"] else None
    return result


def _score_sums(models: list, means: list, weights: list, offsets: list, dims: int):
    """Arrow-batch function: per model, the sum of the silhouettes of one task's points.

    Each point is labelled by its nearest center (ties to the lowest number) and scored with
    ``d_j = w_j * ||p - mu_j||^2 + c_j``. A point whose score is undefined (no other cluster, or
    ``max(a, b) = 0``) counts in ``n`` but not in ``n_s``. Emits one row per model.
    """
    centers = [np.asarray(c, dtype=np.float64).reshape(len(c), dims) for c in models]
    mus = [np.asarray(mu, dtype=np.float64).reshape(len(mu), dims) for mu in means]
    ws = [np.asarray(w, dtype=np.float64) for w in weights]
    cs = [np.asarray(c, dtype=np.float64) for c in offsets]

    def run(batches):
        total = np.zeros(len(models))
        n = np.zeros(len(models), np.int64)
        n_s = np.zeros(len(models), np.int64)
        for batch in small_batches(batches, dims):
            x = point_matrix(batch.column(0), dims)
            for m in range(len(models)):
                label = squared_distances(x, centers[m]).argmin(axis=1)
                s = scores(ws[m] * squared_distances(x, mus[m]) + cs[m], label)[2]
                ok = ~np.isnan(s)
                total[m] += s[ok].sum()
                n[m] += len(x)
                n_s[m] += int(ok.sum())
        yield pa.RecordBatch.from_pydict(
            {"m": np.arange(len(models), dtype=np.int32), "total": total, "n": n, "n_s": n_s},
            schema=pa.schema([pa.field("m", pa.int32()), pa.field("total", pa.float64()),
                              pa.field("n", pa.int64()), pa.field("n_s", pa.int64())]))

    return run
