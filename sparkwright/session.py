"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffles, splits
# skewed join partitions and turns a join into a broadcast only after measuring the side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (word counts, user and pair aggregates) grows with the vocabulary and the
    # number of users; RocksDB keeps it off the executor heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


_local_dirs: dict[str, str] = {}  # temporary shared folders of local sessions, by application


def build_session(master: str | None = None, app_name: str = "sparkwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` applied where the cluster has not set a value.

    Settings submitted with the application (spark-defaults, ``--conf``) win over the
    recommendations; ``extra`` wins over both.
    """
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate tables put them here.
    On a cluster the setting must be given (there is no machine-local fallback); a session in
    local mode, whose one machine is the whole cluster, gets a fresh temporary folder if unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
        import tempfile

        path = _local_dirs.setdefault(spark.sparkContext.applicationId, "") or tempfile.mkdtemp(prefix="sparkwright-")
        _local_dirs[spark.sparkContext.applicationId] = path
    spark.sparkContext.setCheckpointDir(path)
    return path
