"""From raw documents to a training mix: grade, clean, deduplicate, decontaminate, and mix.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``. Stages before the last keep the columns of
``documents``; the last adds ``copies``, how often the mix holds a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import decontamination, line_dedup, mixing, ngram_join, queries
from sparkwright.llm.stored import small_side, stored
from sparkwright.sources.lines import table_path


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of id and text; it is never null, unlike ids."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier selects; it is trained on the labelled ones."""
    return queries.graded_documents(spark, tables_dir, docs).where("keep").select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without line blocks that earlier ones hold; those of which nothing is left go."""
    cleaned = line_dedup.remove_copied_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates, once if its row repeats; rows without an id come last."""
    keyed = with_row_key(docs)
    groups = (ngram_join.similar_documents(keyed.select("row_key", "text"), id="row_key")
              .groupBy("row_key").agg(F.min("component_id").alias("group"), F.count("*").alias("n_rows")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n_rows")).alias("first")
    firsts = stored(keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("group").agg(first).select("first.row_key", "first.n_rows"))
    kept = keyed.join(small_side(firsts), "row_key")
    return kept.where("n_rows = 1").union(kept.where("n_rows > 1").dropDuplicates(["row_key"])).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    keyed = with_row_key(docs)
    leaks = stored(decontamination.find_passages(keyed, items, id="row_key").where("n_hit > 0").select("row_key").distinct())
    return keyed.join(small_side(leaks), "row_key", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix with their ``copies``; sources weigh 5, 2, 1 in turn."""
    keyed = with_row_key(docs)
    sizes = stored(keyed.select("row_key", "source", queries.word_count().alias("size")))
    targets = mixing.source_targets(sizes, queries.SOURCE_WEIGHTS, queries.MAX_REPEATS)
    chosen = mixing.mix_sources(sizes, targets, id="row_key").where("copies > 0").select("row_key", "copies").distinct()
    return keyed.join(small_side(stored(chosen)), "row_key").select(*docs.columns, "copies")


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_copied_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_benchmark_passages),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
