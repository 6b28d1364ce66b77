"""Running word counts and vocabulary size over a stream of landed text lines.

One stateful aggregation keyed by ``(kind, key)`` keeps both the count of every word
(``kind = 'word'``) and the number of documents (``kind = 'doc'``, one row). In update mode each
micro-batch emits only the keys it changed; those rows are appended to a batch table, and the
current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkwright import sinks
from sparkwright.functions.text import word_tokens
from sparkwright.sources.documents import parse_documents
from sparkwright.streaming.runner import batch_writer, read_line_stream, start

CHANGE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
])
COUNT_KEYS = ("kind", "key")


def corpus_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregation of documents and word occurrences, ``(kind, key, count)``."""
    docs = parse_documents(lines)
    doc_key = F.array(F.struct(F.lit("doc").alias("kind"), F.lit("").alias("key")))
    word_keys = F.transform(word_tokens(F.col("text")), lambda w: F.struct(F.lit("word").alias("kind"), w.alias("key")))
    keyed = docs.select(F.explode(F.concat(doc_key, word_keys)).alias("e")).select("e.kind", "e.key")
    return keyed.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("count"))


def start_corpus_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) the running counts over the text lines landing under ``landing``."""
    counts = corpus_counts(read_line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    return start(counts, batch_writer(out_dir, keys=COUNT_KEYS), checkpoint_dir, output_mode="update", trigger=trigger)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(kind, key, count)``: the latest value of every key."""
    return sinks.read_latest(spark, out_dir, CHANGE_SCHEMA, COUNT_KEYS)


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(word, count)`` as of the last committed micro-batch."""
    return current_counts(spark, out_dir).where(F.col("kind") == "word").select(F.col("key").alias("word"), "count")


def vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(n_documents, n_words)`` as of the last committed micro-batch."""
    current = current_counts(spark, out_dir)
    return current.agg(
        F.coalesce(F.max(F.when(F.col("kind") == "doc", F.col("count"))), F.lit(0)).cast("long").alias("n_documents"),
        F.count_if(F.col("kind") == "word").cast("long").alias("n_words"))
