"""Clustering jobs over the ``labeled_point_lines`` and ``point_lines`` landing tables.

Defaults follow the evaluation job: ``k = 6`` labels, ``t = 20`` expected sampled points per
cluster, seed 42; k-means uses 7-coordinate points, ``k = 10`` and 20 rounds.
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators import clustering as km
from sparkwright.operators import sampling as smp
from sparkwright.operators import silhouette as sil
from sparkwright.sources.lines import read_lines, table_path
from sparkwright.sources.points import classify_points, parse_labeled_points

LABELED_TABLE = "labeled_point_lines"
POINTS_TABLE = "point_lines"
POINT_DIMS = 7


def _clustering(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return parse_labeled_points(read_lines(spark, table_path(tables_dir, LABELED_TABLE), partitions))


def read_full_points(spark: SparkSession, tables_dir: str, partitions: int | None = None,
                     dims: int = POINT_DIMS) -> DataFrame:
    """Points with exactly ``dims`` coordinates, ``(point_id, features)``."""
    classified = classify_points(read_lines(spark, table_path(tables_dir, POINTS_TABLE), partitions))
    return (classified.where(F.size("features") == dims)
            .select(F.col("line_id").alias("point_id"), "features"))


# ---- a given clustering -------------------------------------------------------------------

def read_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, features, cluster)`` for the lines that are labeled points."""
    return _clustering(spark, tables_dir)


def cluster_sizes(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return smp.cluster_sizes(_clustering(spark, tables_dir), k)


def with_cluster_size(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20) -> DataFrame:
    return smp.with_cluster_size(_clustering(spark, tables_dir), t, k)


def sampling_fractions(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20) -> DataFrame:
    return smp.sampling_fractions(smp.cluster_sizes(_clustering(spark, tables_dir), k), t)


def stratified_sample(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return smp.stratified_sample(_clustering(spark, tables_dir), t, seed, k)


def cluster_distance_sums(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return sil.cluster_distance_sums(_clustering(spark, tables_dir), k, t, seed)


def point_silhouette(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return sil.point_silhouette(_clustering(spark, tables_dir), k, t, seed)


def approx_silhouette(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return sil.approx_silhouette(_clustering(spark, tables_dir), k, t, seed)


def sample_silhouette(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return sil.sample_silhouette(_clustering(spark, tables_dir), k, t, seed)


def sample_silhouette_actual(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20,
                             seed: int = 42) -> DataFrame:
    return sil.sample_silhouette(_clustering(spark, tables_dir), k, t, seed, denominator="actual")


def exact_silhouette(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return sil.exact_silhouette(_clustering(spark, tables_dir), k)


def silhouette_per_cluster(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42) -> DataFrame:
    return sil.silhouette_per_cluster(_clustering(spark, tables_dir), k, t, seed)


def _report(clustering: DataFrame, summary: sil.ClusterSummary) -> DataFrame:
    """Both scores from one scoring pass: all points, and the sampled ones among them."""
    flagged = clustering.withColumn("sampled", sil.sampled_flag(summary))
    scores = sil.score_points(flagged, summary, keep=("sampled",))
    agg = scores.agg(
        F.count(F.lit(1)).alias("n"), F.count("s").alias("n_s"), F.avg("s").alias("mean"),
        F.count_if("sampled").alias("n_sampled"), F.count(F.when(F.col("sampled"), F.col("s"))).alias("n_sampled_s"),
        F.avg(F.when(F.col("sampled"), F.col("s"))).alias("sample_mean"))
    defined = F.lit(summary.defined)
    return agg.select(
        F.col("n").cast("long").alias("n_points"), F.col("n_sampled").cast("long").alias("n_sampled"),
        F.when(defined & (F.col("n_s") == F.col("n")), F.col("mean")).alias("approx_silhouette"),
        F.when(defined & (F.col("n_sampled_s") == F.col("n_sampled")), F.col("sample_mean")).alias("sample_silhouette"))


REPORT_SCHEMA = T.StructType([
    T.StructField("n_points", T.LongType()), T.StructField("n_sampled", T.LongType()),
    T.StructField("approx_silhouette", T.DoubleType()), T.StructField("sample_silhouette", T.DoubleType()),
])


def _one_row(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a one-row result while the inputs are still persisted."""
    return spark.createDataFrame([tuple(df.collect()[0])], REPORT_SCHEMA)


def silhouette_report(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20, seed: int = 42,
                      partitions: int = 8) -> DataFrame:
    """The clustering evaluation job: both sample-based scores sharing one reproducible sample.

    The parsed points are persisted for the three passes (sizes, sample moments, scores) and
    released once the one-row result is computed.
    """
    clustering = smp.check_labels(_clustering(spark, tables_dir, partitions), k).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _one_row(spark, _report(clustering, sil.summarize(clustering, k, t, seed)))
    finally:
        clustering.unpersist()


def silhouette_report_random_sample(spark: SparkSession, tables_dir: str, k: int = 6, t: int = 20,
                                    partitions: int = 8) -> DataFrame:
    """The evaluation job with a new sample on every run.

    Only the seed is drawn at random. Which points it selects follows from their ids, so both passes
    over the points see one sample, also when persisted points are lost and read again.
    """
    return silhouette_report(spark, tables_dir, k, t, secrets.randbits(62), partitions)


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return km.cluster_centroids(_clustering(spark, tables_dir))


def misassigned_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    clustering = _clustering(spark, tables_dir)
    centers = {r["cluster"]: list(r["center"]) for r in km.cluster_centroids(clustering).collect()}
    return km.misassigned_points(clustering, centers)


# ---- unlabeled points and k-means ----------------------------------------------------------

def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, features)``: every parsed point line, last token dropped, any dimension."""
    classified = classify_points(read_lines(spark, table_path(tables_dir, POINTS_TABLE)))
    return classified.where(F.col("features").isNotNull()).select(F.col("line_id").alias("point_id"), "features")


def count_points(spark: SparkSession, tables_dir: str, dims: int = POINT_DIMS) -> DataFrame:
    """``(n_lines, n_points, n_full_dims)`` in one pass."""
    classified = classify_points(read_lines(spark, table_path(tables_dir, POINTS_TABLE)))
    return classified.agg(F.count(F.lit(1)).alias("n_lines"), F.count("features").alias("n_points"),
                          F.count_if(F.size("features") == dims).cast("long").alias("n_full_dims"))


def assign_clusters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Nearest of the ``k`` lowest-id points, numbered in id order, for every point."""
    points = read_full_points(spark, tables_dir)
    return km.assign_clusters(points, km.first_points(points, k))


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 20, partitions: int = 8) -> DataFrame:
    return km.kmeans_fit(read_full_points(spark, tables_dir, partitions), k, max_iter)


def kmeans_fit_default_init(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 20,
                            seed: int = 42, partitions: int = 8) -> DataFrame:
    return km.kmeans_fit_default_init(read_full_points(spark, tables_dir, partitions), k, max_iter, seed)


def kmeans_cost(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 20) -> DataFrame:
    """``(k, n_points, cost)`` of the reproducible model, whose rows hold both sums per center."""
    model = kmeans_fit(spark, tables_dir, k, max_iter)
    return model.agg(F.count("*").cast("int").alias("k"), F.sum("size").alias("n_points"), F.sum("sse").alias("cost"))


SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("k_found", T.IntegerType()),
    T.StructField("t", T.IntegerType()), T.StructField("silhouette", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
])


def sweep(points: DataFrame, k_start: int, h: int, max_iter: int, sample_size: int, seed: int,
          default_init: bool, exact: bool = False) -> list[tuple]:
    """Rows ``(k, k_found, t, silhouette, cost)`` for k in ``[k_start, k_start + h)``.

    With the reproducible start all models are fitted together, one pass per Lloyd round for all
    of them; MLlib fits run concurrently, one per k, on one cached copy of the points. The final
    labelling, the sample moments and the scores of all models then take one pass each.
    ``exact`` appends the number of points and the silhouette over all of them to each row.
    """
    ks = list(range(k_start, k_start + h))
    if default_init:
        models = km.mllib_centers_many(points, ks, max_iter, seed)
        stats = km.round_stats_many(points, models)
    else:
        firsts = km.first_points(points, max(ks))
        fitted = km.lloyd_many(points, [firsts[:k] for k in ks], max_iter)
        models, stats = [c for c, _ in fitted], [st for _, st in fitted]
    sizes = [[int(st[j]["n"]) if j in st else 0 for j in range(len(c))] for c, st in zip(models, stats)]
    costs = [float(sum(r["sse"] for r in st.values())) for st in stats]
    ts = [sample_size // k for k in ks]
    scores = sil.approx_silhouette_many(points, models, sizes, ts, seed)
    rows = [(k, len(c), t, s if len(c) == k else None, cost)
            for k, c, t, s, cost in zip(ks, models, ts, scores, costs)]
    if exact:  # a sample as large as the largest cluster leaves nothing out
        full = sil.approx_silhouette_many(points, models, sizes, [max(n) for n in sizes], seed)
        rows = [(*row, sum(n), s if len(c) == k else None) for row, n, s, k, c in zip(rows, sizes, full, ks, models)]
    return rows


def kmeans_sweep(spark: SparkSession, tables_dir: str, k_start: int = 2, h: int = 9, max_iter: int = 20,
                 sample_size: int = 1000, seed: int = 42, partitions: int = 8) -> DataFrame:
    """``(k, t, silhouette, cost)`` of reproducible k-means for each k of the range."""
    points = km.persist_for_rounds(read_full_points(spark, tables_dir, partitions))
    try:
        rows = sweep(points, k_start, h, max_iter, sample_size, seed, default_init=False)
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA).select("k", "t", "silhouette", "cost")


def silhouette_by_k_exact(spark: SparkSession, tables_dir: str, k_start: int = 2, h: int = 9, max_iter: int = 20,
                          sample_size: int = 1000, seed: int = 42, partitions: int = 8) -> DataFrame:
    """``(k, n_points, exact_silhouette, silhouette)`` of the reproducible sweep, to see how far sampling drifts."""
    points = km.persist_for_rounds(read_full_points(spark, tables_dir, partitions))
    try:
        rows = sweep(points, k_start, h, max_iter, sample_size, seed, default_init=False, exact=True)
    finally:
        points.unpersist()
    return spark.createDataFrame([(k, n, full, sampled) for k, _, _, sampled, _, n, full in rows],
                                 "k int, n_points long, exact_silhouette double, silhouette double")


def kmeans_elbow(spark: SparkSession, tables_dir: str, k_start: int = 1, h: int = 10, max_iter: int = 20, seed: int = 42,
                 partitions: int = 8) -> DataFrame:
    """Cost of default k-means for each k of the range, and the share of the points' spread that it explains."""
    points = km.persist_for_rounds(read_full_points(spark, tables_dir, partitions))
    try:
        return km.kmeans_elbow(points, range(k_start, k_start + h), max_iter, seed)
    finally:
        points.unpersist()


def kmeans_sweep_report(spark: SparkSession, tables_dir: str, k_start: int = 2, h: int = 9, max_iter: int = 20,
                        sample_size: int = 1000, partitions: int = 8, seed: int = 42) -> DataFrame:
    """The cluster-count search job: points read once into ``partitions`` tasks and cached for
    every k; MLlib k-means with default seeding; approximate silhouette and cost per k."""
    points = km.persist_for_rounds(read_full_points(spark, tables_dir, partitions))
    try:
        rows = sweep(points, k_start, h, max_iter, sample_size, seed, default_init=True)
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def best_k_by_silhouette(spark: SparkSession, tables_dir: str, k_start: int = 2, h: int = 9, max_iter: int = 20,
                         sample_size: int = 1000, seed: int = 42) -> DataFrame:
    """``(k, silhouette, cost)`` of the swept k with the highest silhouette, ties to the smaller k."""
    swept = kmeans_sweep(spark, tables_dir, k_start, h, max_iter, sample_size, seed)
    return (swept.where(F.col("silhouette").isNotNull()).orderBy(F.col("silhouette").desc(), "k").limit(1)
            .select("k", "silhouette", "cost"))


# Reference SQL (DuckDB dialect) over the views ``labeled_point_lines`` and ``point_lines``.
# Silhouettes are stated literally, as sums over pairs of a point and a sampled point, which is
# independent of the closed form the DataFrame code uses.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DECIMAL = r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'"


def _split_sql(table: str, delimiter: str) -> str:
    return rf"""
SELECT line_id, file_name, line_no, line, text,
       CASE WHEN text = '' THEN ['']
            WHEN regexp_replace(text, '{delimiter}+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(text, '{delimiter}+$', ''), '{delimiter}') END AS fields
FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM {table})
"""


LABELED_CLASSIFIED_SQL = f"""
SELECT line_id, file_name, line_no, line,
       CASE WHEN len(fields) >= 2 AND coalesce(list_bool_and(list_transform(coords,
                      lambda x: regexp_full_match({_TRIM.format(x='x')}, {_DECIMAL}))), false)
                 AND regexp_full_match(label, '[+-]?\\d+') AND TRY_CAST(label AS INTEGER) IS NOT NULL
            THEN list_transform(coords, lambda x: TRY_CAST({_TRIM.format(x='x')} AS DOUBLE)) END AS features,
       CASE WHEN regexp_full_match(label, '[+-]?\\d+') THEN TRY_CAST(label AS INTEGER) END AS cluster
FROM (SELECT *, fields[1:len(fields) - 1] AS coords, fields[len(fields)] AS label
      FROM ({_split_sql('labeled_point_lines', ',')}))
"""

READ_LABELED_POINTS_SQL = f"""
SELECT line_id AS point_id, features, cluster FROM ({LABELED_CLASSIFIED_SQL}) WHERE features IS NOT NULL
"""

CLUSTER_SIZES_SQL = f"""
SELECT l.range::INTEGER AS cluster, coalesce(c.n, 0)::BIGINT AS size
FROM range(6) l LEFT JOIN (SELECT cluster, count(*) AS n FROM ({READ_LABELED_POINTS_SQL}) GROUP BY cluster) c
ON l.range = c.cluster
"""

SAMPLING_FRACTIONS_SQL = f"""
SELECT cluster, size, CASE WHEN size = 0 THEN 1.0 ELSE least(20.0 / size, 1.0) END AS fraction
FROM ({CLUSTER_SIZES_SQL})
"""

WITH_CLUSTER_SIZE_SQL = f"""
SELECT p.point_id, p.cluster, s.size, least(20, s.size)::BIGINT AS denom
FROM ({READ_LABELED_POINTS_SQL}) p JOIN ({CLUSTER_SIZES_SQL}) s USING (cluster)
"""

STRATIFIED_SAMPLE_SQL = f"""
SELECT p.point_id, p.features, p.cluster
FROM ({READ_LABELED_POINTS_SQL}) p JOIN ({SAMPLING_FRACTIONS_SQL}) f USING (cluster)
WHERE ('0x' || substr(md5('42:' || p.point_id), 1, 8))::BIGINT / 4294967296.0 < f.fraction
"""

_SQDIST = "list_sum(list_transform(list_zip(p.features, q.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"

CLUSTER_DISTANCE_SUMS_SQL = f"""
WITH pts AS ({READ_LABELED_POINTS_SQL}), samp AS ({STRATIFIED_SAMPLE_SQL}),
     sums AS (SELECT p.point_id, q.cluster AS target_cluster, sum({_SQDIST}) AS ds FROM pts p, samp q GROUP BY ALL)
SELECT p.point_id, p.cluster, l.range::INTEGER AS target_cluster, coalesce(s.ds, 0.0) AS dist_sum
FROM pts p CROSS JOIN range(6) l LEFT JOIN sums s ON s.point_id = p.point_id AND s.target_cluster = l.range
"""


def _silhouette_sql(sample_sql: str, divisor: str, scored: str = "pts") -> str:
    """Per-point a, b, s over ``scored`` points against ``sample_sql``, divisor per target cluster."""
    return f"""
WITH pts AS ({READ_LABELED_POINTS_SQL}), samp AS ({sample_sql}), sizes AS ({CLUSTER_SIZES_SQL}),
     drawn AS (SELECT cluster, count(*) AS m FROM samp GROUP BY cluster),
     sums AS (SELECT p.point_id, q.cluster AS j, sum({_SQDIST}) AS ds FROM {scored} p, samp q GROUP BY ALL),
     d AS (SELECT p.point_id, p.cluster, l.range AS j,
                  CASE WHEN coalesce(dr.m, 0) = 0 THEN 0.0 ELSE coalesce(s.ds, 0.0) / ({divisor}) END AS dj
           FROM {scored} p CROSS JOIN range(6) l
           JOIN sizes sz ON sz.cluster = l.range LEFT JOIN drawn dr ON dr.cluster = l.range
           LEFT JOIN sums s ON s.point_id = p.point_id AND s.j = l.range),
     ab AS (SELECT point_id, cluster, max(CASE WHEN j = cluster THEN dj END) AS a,
                   min(CASE WHEN j <> cluster THEN dj END) AS b FROM d GROUP BY point_id, cluster)
SELECT point_id, cluster, a, b, CASE WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) END AS s FROM ab
"""


POINT_SILHOUETTE_SQL = _silhouette_sql(STRATIFIED_SAMPLE_SQL, "least(20, sz.size)")

_DEFINED = f"(SELECT min(size) > 0 FROM ({CLUSTER_SIZES_SQL}))"

APPROX_SILHOUETTE_SQL = f"""
SELECT CASE WHEN {_DEFINED} AND count(s) = count(*) THEN avg(s) END AS silhouette, count(*)::BIGINT AS n_points
FROM ({POINT_SILHOUETTE_SQL})
"""

SAMPLE_SILHOUETTE_SQL = f"""
SELECT CASE WHEN {_DEFINED} AND count(s) = count(*) THEN avg(s) END AS silhouette, count(*)::BIGINT AS n_points
FROM ({_silhouette_sql(STRATIFIED_SAMPLE_SQL, "least(20, sz.size)", scored="samp")})
"""

SAMPLE_SILHOUETTE_ACTUAL_SQL = f"""
SELECT CASE WHEN {_DEFINED} AND count(s) = count(*) THEN avg(s) END AS silhouette, count(*)::BIGINT AS n_points
FROM ({_silhouette_sql(STRATIFIED_SAMPLE_SQL, "dr.m", scored="samp")})
"""

EXACT_SILHOUETTE_SQL = f"""
SELECT CASE WHEN {_DEFINED} AND count(s) = count(*) THEN avg(s) END AS silhouette, count(*)::BIGINT AS n_points
FROM ({_silhouette_sql(READ_LABELED_POINTS_SQL, "sz.size")})
"""

SILHOUETTE_PER_CLUSTER_SQL = f"""
WITH sc AS ({POINT_SILHOUETTE_SQL}), samp AS ({STRATIFIED_SAMPLE_SQL})
SELECT z.cluster, z.size, (SELECT count(*) FROM samp WHERE samp.cluster = z.cluster)::BIGINT AS n_sampled,
       (SELECT CASE WHEN count(*) > 0 AND count(s) = count(*) THEN avg(s) END FROM sc WHERE sc.cluster = z.cluster)
         AS silhouette
FROM ({CLUSTER_SIZES_SQL}) z
"""

SILHOUETTE_REPORT_SQL = f"""
SELECT a.n_points, s.n_points AS n_sampled, a.silhouette AS approx_silhouette, s.silhouette AS sample_silhouette
FROM ({APPROX_SILHOUETTE_SQL}) a, ({SAMPLE_SILHOUETTE_SQL}) s
"""

CLUSTER_CENTROIDS_SQL = f"""
WITH pts AS ({READ_LABELED_POINTS_SQL}),
     c AS (SELECT cluster, count(*)::BIGINT AS size, [avg(features[1]), avg(features[2])] AS center
           FROM pts GROUP BY cluster)
SELECT c.cluster, c.size, c.center,
       sum(list_sum(list_transform(list_zip(p.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS sse
FROM c JOIN pts p USING (cluster) GROUP BY c.cluster, c.size, c.center
"""

MISASSIGNED_POINTS_SQL = f"""
WITH pts AS ({READ_LABELED_POINTS_SQL}), c AS ({CLUSTER_CENTROIDS_SQL}),
     d AS (SELECT p.point_id, p.cluster, c.cluster AS j,
                  list_sum(list_transform(list_zip(p.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS dist
           FROM pts p, c),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist, j) AS r FROM d)
SELECT n.point_id, n.cluster, n.j::INTEGER AS nearest_cluster, o.dist AS own_dist, n.dist AS nearest_dist
FROM ranked n JOIN d o ON o.point_id = n.point_id AND o.j = o.cluster
WHERE n.r = 1 AND o.dist > n.dist
"""

POINTS_CLASSIFIED_SQL = f"""
SELECT line_id, file_name, line_no, line,
       CASE WHEN len(coords) >= 1 AND coalesce(list_bool_and(list_transform(coords,
                      lambda x: regexp_full_match({_TRIM.format(x='x')}, {_DECIMAL}))), false)
            THEN list_transform(coords, lambda x: TRY_CAST({_TRIM.format(x='x')} AS DOUBLE)) END AS features
FROM (SELECT *, fields[1:len(fields) - 1] AS coords FROM ({_split_sql('point_lines', ' ')}))
"""

READ_POINTS_SQL = f"SELECT line_id AS point_id, features FROM ({POINTS_CLASSIFIED_SQL}) WHERE features IS NOT NULL"

COUNT_POINTS_SQL = f"""
SELECT count(*)::BIGINT AS n_lines, count(features)::BIGINT AS n_points,
       count(*) FILTER (WHERE len(features) = 7)::BIGINT AS n_full_dims
FROM ({POINTS_CLASSIFIED_SQL})
"""

ASSIGN_CLUSTERS_SQL = f"""
WITH pts AS (SELECT point_id, features FROM ({READ_POINTS_SQL}) WHERE len(features) = 7),
     c AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS j, features AS center
           FROM pts ORDER BY point_id LIMIT 10),
     d AS (SELECT p.point_id, c.j, list_sum(list_transform(list_zip(p.features, c.center),
                                                     lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS dist FROM pts p, c),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist, j) AS r FROM d)
SELECT point_id, j AS cluster, dist FROM ranked WHERE r = 1
"""
