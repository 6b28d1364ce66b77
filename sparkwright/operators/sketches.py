"""Approximate word statistics in memory that does not grow with the vocabulary.

* Distinct words: HyperLogLog++ (``approx_count_distinct``), a fixed-size register array per
  task, merged across tasks.
* Heavy hitters: Misra-Gries summaries of at most ``capacity`` counters, built per partition over
  Arrow batches and merged by summing. A word's estimate undercounts by at most
  ``N / (capacity + 1)`` over the whole corpus of ``N`` tokens, so with
  ``capacity >= 4 / phi`` every word of frequency at least ``phi * N`` is found, no word below
  ``phi * N / 2`` is reported and each estimate is within ``phi * N / 4`` of the exact count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.text import word_tokens

SUMMARY_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def approx_vocabulary_size(docs: DataFrame, relative_error: float = 0.01, text: str = "text") -> DataFrame:
    """``(n_words_estimate, n_documents)`` in one pass over the documents.

    ``posexplode_outer`` keeps documents without tokens as one NULL row, so the exact document
    count and the sketch of the words come out of the same aggregation.
    """
    exploded = docs.select(F.posexplode_outer(word_tokens(F.col(text))).alias("pos", "word"))
    return exploded.agg(
        F.approx_count_distinct("word", relative_error).cast("double").alias("n_words_estimate"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("long").alias("n_documents"),
    )


def misra_gries(tokens: DataFrame, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries ``(word, count)`` of at most ``capacity`` words each.

    The summary function is a closure, so it travels to the executors by value and needs only
    pandas there.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counters = counters.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Misra-Gries merge: subtract the (capacity+1)-th largest counter from all of them.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"word": counters.index.astype(object), "count": counters.values.astype("int64")})

    return tokens.select("word").mapInPandas(summarize, SUMMARY_SCHEMA)


def heavy_hitters(tokens: DataFrame, phi: float = 0.001) -> DataFrame:
    """``(word, count_estimate)`` for the words occurring in at least about ``phi`` of all tokens.

    Partition summaries hold at most ``capacity`` words each, so the merge shuffles at most
    ``partitions * capacity`` rows whatever the corpus size. The corpus total, which sets the
    reporting threshold, is a plain count on the JVM side before the summaries are built.
    """
    capacity = math.ceil(4 / phi)
    total = tokens.count()
    summaries = misra_gries(tokens, capacity)
    threshold = 0.75 * phi * total
    estimates = (summaries.groupBy("word")
                 .agg(F.sum("count").cast("long").alias("count_estimate")))
    return estimates.where(F.col("count_estimate") >= F.lit(threshold))
