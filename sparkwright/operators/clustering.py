"""k-means clustering, nearest-center assignment and the quality of a given clustering.

Centers live on the driver: there are at most k of them, a bound set by the caller. Each Lloyd
round is one pass over the (cached) points: every task labels its points and sums them per
nearest center in Arrow batches with numpy, emitting one row per center it saw, and a groupBy
merges those k-row partials. The plan of a round does not grow with the round number, no point
ever leaves its task, and the shuffle of a round carries at most tasks x k rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.point_batches import label_groups, point_matrix, small_batches, squared_distances
from sparkwright.functions.vectors import nearest_center, require_dims
from sparkwright.operators.sampling import check_labels

Centers = list[list[float]]

MODEL_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("size", T.LongType()),
    T.StructField("sse", T.DoubleType()),
])


def first_points(points: DataFrame, k: int) -> Centers:
    """Features of the ``k`` points with the lowest ``point_id``, in id order."""
    rows = points.orderBy("point_id").limit(k).select("features").collect()
    return [list(map(float, r["features"])) for r in rows]


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]], keep: tuple[str, ...] = ("point_id",)) -> DataFrame:
    """``(*keep, cluster, dist)``: nearest center by squared distance, ties to the lowest number.

    The dimension check runs once per point in its own projection; the distances to the centers
    are then plain arithmetic on that checked column.
    """
    dims = len(centers[0])
    checked = points.select(*keep, require_dims(F.col("features"), dims).alias("_f"))
    near = nearest_center(F.col("_f"), centers)
    return checked.select(*keep, near.alias("n")).select(*keep, F.col("n.cluster").alias("cluster"),
                                                         F.col("n.dist").alias("dist"))


def _round_stats(points: DataFrame, centers: Centers) -> dict:
    """Per nearest center: count ``n``, summed distance ``sse`` and per-coordinate sums ``s0..``."""
    return round_stats_many(points, [centers])[0]


def lloyd(points: DataFrame, centers: Centers, max_iter: int) -> tuple[Centers, dict, bool]:
    """Lloyd rounds from ``centers``: returns (final centers, statistics of the last round, converged).

    A round assigns every point to its nearest center, then moves each center to the mean of its
    points; a center without points keeps its place. The loop stops after ``max_iter`` rounds or
    after a round that moves no center, in which case the last round's statistics describe the
    final centers as well.
    """
    stats: dict = {}
    converged = False
    for _ in range(max_iter):
        stats = _round_stats(points, centers)
        moved = []
        for j, c in enumerate(centers):
            r = stats.get(j)
            moved.append([r[f"s{i}"] / r["n"] for i in range(len(c))] if r else c)
        converged = moved == centers
        centers = moved
        if converged:
            break
    return centers, stats, converged


def _model_frame(points: DataFrame, centers: Centers, stats: dict) -> DataFrame:
    rows = [(j, [float(x) for x in c], int(stats[j]["n"]) if j in stats else 0,
             float(stats[j]["sse"]) if j in stats else 0.0) for j, c in enumerate(centers)]
    return points.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def persist_for_rounds(points: DataFrame) -> DataFrame:
    """``points`` persisted in the partitions they have.

    Iterative jobs scan the same points once per round; an input of few splits should be dealt over
    more tasks when it is read.
    """
    return points.persist(StorageLevel.MEMORY_AND_DISK)


def _cached(points: DataFrame, dims: int | None = None) -> tuple[DataFrame, bool]:
    """Points persisted for repeated rounds, unless the caller already persisted them."""
    if points.storageLevel.useMemory or points.storageLevel.useDisk:
        return points, False
    features = require_dims(F.col("features"), dims) if dims else F.col("features")
    return persist_for_rounds(points.select("point_id", features.alias("features"))), True


def kmeans_fit(points: DataFrame, k: int, max_iter: int = 20, init: Centers | None = None) -> DataFrame:
    """``(cluster, center, size, sse)``: Lloyd's k-means from the ``k`` lowest-id points.

    ``size`` and ``sse`` describe the points nearest to each final center. The points are
    persisted for the rounds unless the caller already did so.
    """
    data, owned = _cached(points)
    try:
        start = [list(c) for c in init] if init is not None else first_points(data, k)
        centers, stats, converged = lloyd(data, start, max_iter)
        if not converged:
            stats = _round_stats(data, centers)
        return _model_frame(data, centers, stats)
    finally:
        if owned:
            data.unpersist()


def mllib_centers(points: DataFrame, k: int, max_iter: int = 20, seed: int = 42) -> Centers:
    """Centers from MLlib k-means with its default k-means|| seeding (possibly fewer than ``k``)."""
    return mllib_centers_many(points, [k], max_iter, seed)[0]


def mllib_centers_many(points: DataFrame, ks: Sequence[int], max_iter: int = 20, seed: int = 42) -> list[Centers]:
    """MLlib k-means centers for every k of ``ks``, fitted concurrently on one cached copy.

    The points are converted to MLlib vectors and persisted once for all fits (a fit given a
    persisted input does not cache its own copy). The fits are independent, so they are
    submitted from a thread pool and their jobs share the cluster instead of queueing one fit
    behind another. Each fit is seeded, so its centers do not depend on the interleaving.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector("features").alias("v")).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(k: int) -> Centers:
        if k == 1:  # the seeding needs two centers; a single one is the mean
            dims = points.select(F.max(F.size("features"))).first()[0] or 0
            return [list(r["mean"]) for r in label_groups(points.select("features", F.lit(0).alias("cluster")), dims).collect()]
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="v").fit(vectors)
        return [list(map(float, c)) for c in model.clusterCenters()]

    try:
        with ThreadPoolExecutor(max_workers=len(ks)) as pool:
            return list(pool.map(fit, ks))
    finally:
        vectors.unpersist()


def kmeans_fit_default_init(points: DataFrame, k: int, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """``(cluster, center, size, sse)`` from MLlib k-means with its default k-means|| seeding.

    MLlib may return fewer than ``k`` centers. Centers that end up with no nearest point are
    dropped and the rest renumbered in order, which leaves every point's assignment unchanged.
    """
    data, owned = _cached(points)
    try:
        centers = mllib_centers(data, k, max_iter, seed)
        stats = _round_stats(data, centers)
        kept = [j for j in range(len(centers)) if j in stats]
        renumbered = [centers[j] for j in kept]
        return _model_frame(data, renumbered, {new: stats[old] for new, old in enumerate(kept)})
    finally:
        if owned:
            data.unpersist()


def model_centers(model: DataFrame) -> Centers:
    """Centers of a ``(cluster, center, ...)`` model table in cluster order (at most k rows)."""
    return [list(r["center"]) for r in model.orderBy("cluster").select("center").collect()]


def kmeans_cost(points: DataFrame, centers: Centers) -> DataFrame:
    """``(k, n_points, cost)``: total squared distance of all points to their nearest center."""
    assigned = assign_clusters(points, centers, keep=())
    return assigned.agg(F.lit(len(centers)).alias("k"), F.count(F.lit(1)).alias("n_points"),
                        F.sum("dist").alias("cost"))


def cluster_centroids(clustering: DataFrame, k: int | None = None) -> DataFrame:
    """``(cluster, size, center, sse)`` of each label present; with ``k``, labels outside ``[0, k)`` fail."""
    if k is not None:
        clustering = check_labels(clustering, k)
    sizes = clustering.agg(F.min(F.size("features")), F.max(F.size("features"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"points of unequal dimension: {sizes[0]} to {sizes[1]}")
    dims = sizes[0] or 0
    return label_groups(clustering, dims).select(F.col("key").cast("int").alias("cluster"), F.col("n").alias("size"),
                                                 F.col("mean").alias("center"), "sse").orderBy("cluster")


def misassigned_points(clustering: DataFrame, centers: dict) -> DataFrame:
    """Points strictly nearer another cluster's center than their own.

    ``centers`` maps each label to its center. Returns ``(point_id, cluster, nearest_cluster,
    own_dist, nearest_dist)``; the nearest center is taken over all labels, ties to the lowest.
    """
    labels = np.array(sorted(centers), np.int32)
    places = np.array([centers[j] for j in labels], np.float64)
    dims = places.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max(dims, len(labels))):
            dist = squared_distances(point_matrix(batch.column("features"), dims), places)
            nearest, rows = dist.argmin(axis=1), np.arange(len(dist))
            own = dist[rows, np.searchsorted(labels, batch.column("cluster").to_numpy())]
            found = pa.record_batch([batch.column("point_id"), batch.column("cluster"), labels[nearest], own, dist[rows, nearest]],
                                    names=["point_id", "cluster", "nearest_cluster", "own_dist", "nearest_dist"])
            yield found.filter(pa.array(own > dist[rows, nearest]))

    rows = clustering.select("point_id", "cluster", "features")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("nearest_cluster", T.IntegerType()),
                           T.StructField("own_dist", T.DoubleType()), T.StructField("nearest_dist", T.DoubleType())])
    return rows.mapInArrow(compare, schema)


def refine_clustering(clustering: DataFrame, dims: int, max_iter: int = 20) -> DataFrame:
    """Every point with the label that k-means gives it when started from the clustering's own centers.

    Returns ``(point_id, features, cluster, new_cluster, dist_before, dist_after)``: squared distances to the
    first center of the old label and the final center of the new one. Labels without points take no part.
    """
    points = persist_for_rounds(clustering.select("point_id", "features", "cluster"))
    try:
        means = {r["cluster"]: r["center"] for r in cluster_centroids(points).collect()}
        labels = np.array(sorted(means), np.int32)
        start = [list(means[j]) for j in labels.tolist()]
        final = lloyd(points, start, max_iter)[0] if start else []
    finally:
        points.unpersist()
    before, after = (np.array(c, np.float64).reshape(-1, dims) for c in (start, final))

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max(dims, len(labels))):
            at = point_matrix(batch.column("features"), dims)
            dist, rows = squared_distances(at, after), np.arange(len(at))
            nearest = dist.argmin(axis=1)
            apart = at - before[np.searchsorted(labels, batch.column("cluster").to_numpy())]
            yield pa.record_batch([*batch.columns, labels[nearest], np.einsum("ij,ij->i", apart, apart), dist[rows, nearest]],
                                  names=[*batch.schema.names, "new_cluster", "dist_before", "dist_after"])

    return clustering.select("point_id", "features", "cluster").mapInArrow(
        relabel, "point_id long, features array<double>, cluster int, new_cluster int, dist_before double, dist_after double")


def label_moves(refined: DataFrame) -> DataFrame:
    """``(cluster, new_cluster, n_points, cost_before, cost_after)`` of a refined clustering."""
    return refined.groupBy("cluster", "new_cluster").agg(F.count("*").alias("n_points"), F.sum("dist_before").alias("cost_before"),
                                                         F.sum("dist_after").alias("cost_after"))


# ---- many models at once --------------------------------------------------------------------
#
# A sweep over cluster counts fits several independent models on the same points. Each pass
# below serves all of them: every point is labelled under every model in one expression, the
# rows are exploded per model and aggregated by (model, cluster). The pass count of a sweep is
# then that of its slowest model instead of the sum over models, and every pass is one scan.

def _stats_schema(dims: int) -> T.StructType:
    fields = [T.StructField("m", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
              T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType())]
    return T.StructType(fields + [T.StructField(f"s{i}", T.DoubleType()) for i in range(dims)])


def _partial_stats(models: list[Centers], dims: int):
    """Arrow-batch function: per (model, nearest center) of one task, count, sse and sums.

    Distances are summed per coordinate in order, the nearest center is the first of the
    smallest distances (ties to the lowest number), and centers that no point of the task is
    nearest to emit no row. Memory per batch is the batch itself plus batch rows x k distances.
    """
    arrays = [np.asarray(c, dtype=np.float64).reshape(len(c), dims) for c in models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(c), np.int64) for c in arrays]
        sse = [np.zeros(len(c)) for c in arrays]
        sums = [np.zeros((len(c), dims)) for c in arrays]
        for batch in batches:
            features = batch.column(0)
            if len(features) == 0:
                continue
            if features.null_count:
                raise ValueError("a point has no coordinates")
            lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
            if (lengths != dims).any():
                raise ValueError(f"expected {dims} coordinates, found {int(lengths[lengths != dims][0])}")
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            rows = np.arange(len(x))
            for m, centers in enumerate(arrays):
                dist = np.empty((len(x), len(centers)))
                for j, c in enumerate(centers):
                    diff = x - c
                    dist[:, j] = np.einsum("ij,ij->i", diff, diff)
                nearest = dist.argmin(axis=1)
                k = len(centers)
                counts[m] += np.bincount(nearest, minlength=k)
                sse[m] += np.bincount(nearest, weights=dist[rows, nearest], minlength=k)
                for i in range(dims):
                    sums[m][:, i] += np.bincount(nearest, weights=x[:, i], minlength=k)
        ms, js = [], []
        for m, n in enumerate(counts):
            seen = np.nonzero(n)[0]
            ms.append(np.full(len(seen), m, np.int32))
            js.append(seen.astype(np.int32))
        out = {"m": np.concatenate(ms), "cluster": np.concatenate(js),
               "n": np.concatenate([n[j] for n, j in zip(counts, js)]),
               "sse": np.concatenate([e[j] for e, j in zip(sse, js)])}
        block = np.concatenate([s[j] for s, j in zip(sums, js)]).reshape(-1, dims)
        for i in range(dims):
            out[f"s{i}"] = block[:, i]
        if len(out["m"]):
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [pa.field("m", pa.int32()), pa.field("cluster", pa.int32()), pa.field("n", pa.int64()),
                 pa.field("sse", pa.float64())] + [pa.field(f"s{i}", pa.float64()) for i in range(dims)]))

    return run


def round_stats_many(points: DataFrame, models: list[Centers]) -> list[dict]:
    """For each model, per nearest center: count ``n``, summed distance ``sse`` and sums ``s0..``.

    One pass over the points for all models. Each task reduces its points to at most one row
    per (model, center) before the exchange, so the merge is over tasks x total centers rows.
    """
    dims = len(models[0][0])
    partial = points.select("features").mapInArrow(_partial_stats(models, dims), _stats_schema(dims))
    aggs = [F.sum("n").alias("n"), F.sum("sse").alias("sse")]
    aggs += [F.sum(f"s{i}").alias(f"s{i}") for i in range(dims)]
    out: list[dict] = [{} for _ in models]
    for r in partial.groupBy("m", "cluster").agg(*aggs).collect():
        out[r["m"]][r["cluster"]] = r
    return out


def lloyd_many(points: DataFrame, starts: list[Centers], max_iter: int) -> list[tuple[Centers, dict]]:
    """Lloyd's rounds for several models at once; returns (final centers, final statistics) each.

    A model leaves the active set after a round that moves none of its centers (its last
    statistics then describe its final centers); models still moving after ``max_iter`` rounds
    get one more joint pass for their final statistics.
    """
    centers = [[list(c) for c in s] for s in starts]
    final: list[dict | None] = [None] * len(starts)
    active = list(range(len(starts)))
    for _ in range(max_iter):
        if not active:
            break
        stats = round_stats_many(points, [centers[i] for i in active])
        still = []
        for pos, i in enumerate(active):
            st = stats[pos]
            moved = [[st[j][f"s{x}"] / st[j]["n"] for x in range(len(c))] if j in st else c
                     for j, c in enumerate(centers[i])]
            if moved == centers[i]:
                final[i] = st
            else:
                still.append(i)
            centers[i] = moved
        active = still
    if active:
        stats = round_stats_many(points, [centers[i] for i in active])
        for pos, i in enumerate(active):
            final[i] = stats[pos]
    return [(centers[i], final[i]) for i in range(len(starts))]


def kmeans_elbow(points: DataFrame, ks: Sequence[int], max_iter: int = 20, seed: int = 42) -> DataFrame:
    """``(k, k_found, n_points, centers, cost, explained)`` of default k-means for every k of ``ks``.

    Fitted centers are moved on by Lloyd rounds until they rest, at most ``max_iter`` times; those without points are
    left out. ``explained`` is the part of the spread around the common mean that the clusters take away, null if there is none.
    """
    fitted = lloyd_many(points, mllib_centers_many(points, [1, *ks], max_iter, seed), max_iter)
    spread = sum(r["sse"] for r in fitted[0][1].values())
    rows = []
    for k, (centers, stats) in zip(ks, fitted[1:]):
        used = [list(map(float, centers[j])) for j in sorted(stats)]
        cost = float(sum(r["sse"] for r in stats.values()))
        rows.append((k, len(used), sum(r["n"] for r in stats.values()), used, cost, 1 - cost / spread if spread else None))
    return points.sparkSession.createDataFrame(rows, "k int, k_found int, n_points long, centers array<array<double>>, cost double, explained double")
