"""Landing tables: raw file lines exactly as they arrived.

Every landing table has the frame ``line_id bigint, file_name string, line_no int, line string``
(the review table adds ``received_at timestamp``). Nothing in it is parsed or cleaned; the readers
in this package turn it into typed records.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.session import shared_dir

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REVIEW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of the landing or reference table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_lines(spark: SparkSession, path: str, partitions: int | None = None,
               extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read a landing table, keeping only the frame columns (pruned at the Parquet scan).

    ``partitions`` deals the lines over that many tasks; see :func:`spread`. Off by default: on many
    files the scan is already parallel and spreading would be a needless shuffle.
    """
    df = spark.read.parquet(path).select(*LINE_COLUMNS, *extra_columns)
    return spread(df, partitions)


def _first_ids(files: DataFrame) -> DataFrame:
    """``file_name, first_id`` for ``files (file_name, n_lines)``: where the line ids of each file begin.

    A file's ids begin at a hash of its name, so they do not depend on other files. Where the ids of two
    files would overlap, which among a million files of a million lines has a chance of one in five, the
    one that comes later by name takes another hash of its name until none do.
    """
    def begin(attempt: int) -> Column:
        return F.xxhash64("file_name", F.lit(attempt)).bitwiseAND(F.lit((1 << 62) - 1))

    placed, attempt = files.withColumn("first_id", begin(0)).checkpoint(), 0
    while True:
        block = F.expr("explode(sequence(shiftright(first_id, 40), shiftright(first_id + n_lines, 40)))")
        order = Window.partitionBy("block").orderBy("first_id", "file_name")
        overlapping = (placed.withColumn("block", block).withColumn("last", F.max(F.struct((F.col("first_id") + F.col("n_lines")).alias("end"), "file_name"))
                                                                     .over(order.rowsBetween(Window.unboundedPreceding, -1)))
                       .where("last.end > first_id").select(F.greatest("file_name", "last.file_name").alias("file_name")).distinct())
        if overlapping.isEmpty():
            return placed.select("file_name", "first_id")
        attempt += 1
        moved = overlapping.withColumn("moved", F.lit(True))
        placed = (placed.join(moved, "file_name", "left").withColumn("first_id", F.when(F.col("moved"), begin(attempt)).otherwise(F.col("first_id")))
                  .drop("moved").checkpoint())


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all plain text files below ``folder``, in the frame of a landing table.

    A line ends at LF, CR LF or a lone CR. ``file_name`` is the path within the folder and ``line_no``
    counts from 1 in each file, however many tasks read it. ``line_id`` ascends with ``line_no`` and follows
    from both, so a line keeps it when other files come or go. The files are read twice, first to count the
    lines of each split. Files whose names begin with ``_`` or ``.`` are left out.
    """
    shared_dir(spark)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substring_index(path, root + "/", -1).alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    files = _first_ids(splits.groupBy("file_name").agg(F.sum("n").alias("n_lines")))
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(files, "file_name").checkpoint()
    line_no = (F.col("before") + F.col("at") - F.col("first") + 1).cast("int")
    return (lines.join(splits, ["file_name", "split"]).withColumn("line_no", line_no)
            .select((F.col("first_id") + F.col("line_no")).alias("line_id"), *LINE_COLUMNS[1:]))


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal ``df`` round-robin over ``partitions`` tasks; without a number it keeps its splits.

    Large inputs need a number that fits them: too few tasks hold too many rows each.
    """
    return df.repartition(partitions) if partitions else df
