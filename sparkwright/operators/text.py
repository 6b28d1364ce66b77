"""Word statistics of a corpus of documents ``(doc_id, text)``.

Words are tokens of :func:`sparkwright.functions.text.word_tokens` and compare by exact code
points. Every count is a shuffle on the word with map-side partial aggregation, so a very frequent
word is summed within each task before it crosses the network; the salted and per-partition
variants spell the same idea out as explicit rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.hashing import hash_bucket
from sparkwright.functions.joins import join_spread
from sparkwright.functions.text import utf16_length, word_tokens
from sparkwright.sources.lines import spread


def tokenize(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per token occurrence: ``(doc_id, pos, word)``, ``pos`` 0-based in the document."""
    return docs.select(*keep, F.posexplode(word_tokens(F.col(text))).alias("pos", "word"))


def count_records(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def document_term_counts(tokens: DataFrame) -> DataFrame:
    """``(doc_id, word, count)``: occurrences of each word within each document."""
    return tokens.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(tokens: DataFrame) -> DataFrame:
    """``(word, count)`` over the whole corpus in one aggregation round."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_salted(tokens: DataFrame, buckets: int = 8, seed: int = 42) -> DataFrame:
    """Word counts in two rounds: per (bucket, word) over ``buckets`` buckets, then per word.

    The bucket is a hash of the token's position, so the rows of one frequent word are spread
    over ``buckets`` reducers in the first round and a retried task draws the same buckets.
    """
    salted = tokens.withColumn("bucket", hash_bucket(seed, buckets, F.col("doc_id"), F.col("pos")))
    first = salted.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("partial"))
    return first.groupBy("word").agg(F.sum("partial").cast("long").alias("count"))


def word_count_by_file_salted(tokens: DataFrame, buckets: int = 8, seed: int = 42) -> DataFrame:
    """``(file_name, word, count)`` in two rounds, so that the words of one huge file are spread over ``buckets`` parts."""
    salted = tokens.withColumn("bucket", hash_bucket(seed, buckets, F.col("doc_id"), F.col("pos")))
    first = salted.groupBy("bucket", "file_name", "word").agg(F.count("*").alias("partial"))
    return first.groupBy("file_name", "word").agg(F.sum("partial").cast("long").alias("count"))


def word_count_by_partition(docs: DataFrame, partitions: int = 8, text: str = "text") -> DataFrame:
    """Word counts in two rounds: per (input partition, word) over at least ``partitions``
    partitions, then per word."""
    tokens = tokenize(spread(docs, partitions), text, keep=()).withColumn("part", F.spark_partition_id())
    first = tokens.groupBy("part", "word").agg(F.count(F.lit(1)).alias("partial"))
    return first.groupBy("word").agg(F.sum("partial").cast("long").alias("count"))


def vocabulary_size(word_counts: DataFrame) -> DataFrame:
    """``(n_words)``: the number of distinct words."""
    return word_counts.agg(F.count(F.lit(1)).alias("n_words"))


def average_word_length(word_counts: DataFrame) -> DataFrame:
    """``(avg_len, avg_len_exact)``: mean UTF-16 length of the distinct words.

    ``avg_len`` is truncated to an integer; both are NULL when there are no words.
    """
    sums = word_counts.agg(F.sum(utf16_length(F.col("word"))).alias("total"),
                           F.count(F.lit(1)).alias("n"))
    return sums.select(
        F.when(F.col("n") > 0, F.expr("total div n")).cast("long").alias("avg_len"),
        F.try_divide(F.col("total").cast("double"), F.col("n")).alias("avg_len_exact"),
    )


def top_words(word_counts: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, word, count)``: the ``n`` most frequent words, ties by word in code-point order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def document_lengths(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_distinct)`` per document, computed row by row without a shuffle."""
    tokens = word_tokens(F.col(text))
    return docs.select("doc_id", F.size(tokens).cast("long").alias("n_tokens"),
                       F.size(F.array_distinct(tokens)).cast("long").alias("n_distinct"))


def document_frequency(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n_docs, count)``: documents containing each word and its total occurrences.

    Each document contributes its distinct words (presence) and its tokens (occurrences) to one
    aggregation on the word; no per-document shuffle is needed.
    """
    tokens = word_tokens(F.col(text))
    presence = docs.select(F.explode(F.array_distinct(tokens)).alias("word"),
                           F.lit(1).alias("doc"), F.lit(0).alias("occ"))
    occurrences = docs.select(F.explode(tokens).alias("word"), F.lit(0).alias("doc"), F.lit(1).alias("occ"))
    return (presence.unionByName(occurrences).groupBy("word")
            .agg(F.sum("doc").cast("long").alias("n_docs"), F.sum("occ").cast("long").alias("count")))


def document_keywords(docs: DataFrame, n: int = 10, text: str = "text") -> DataFrame:
    """``(doc_id, rank, word, count, score)``: the ``n`` words that tell a document apart best.

    ``score`` is the word's count in the document times the logarithm of all documents over those with
    the word, so a word in every document scores 0. Ties go to the word that comes first by code points. A
    word's document frequency is copied to several tasks, between which its documents are dealt; each
    task keeps the best words of a document before they meet.
    """
    counts = document_term_counts(tokenize(docs, text))
    spread_counts = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    scored = (join_spread(counts, spread_counts, "word", "doc_id").crossJoin(F.broadcast(count_records(docs, "n_all")))
              .withColumn("score", F.col("count") * F.log(F.col("n_all") / F.col("n_docs"))))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("doc_id", "rank", "word", "count", "score")


def corpus_phrases(docs: DataFrame, min_count: int = 5, min_lift: int = 2, text: str = "text") -> DataFrame:
    """Neighbouring words that stand together at least ``min_lift`` times as often as chance would put them.

    Returns ``(first_word, second_word, count, first_count, second_count, lift)`` of the pairs that occur
    ``min_count`` times or more. Pairs do not span documents; counts are those of the whole corpus.
    """
    words = word_count(tokenize(docs, text, keep=()))
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    tokens = docs.select(word_tokens(F.col(text)).alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    pairs = (tokens.select(F.inline(neighbours).alias("first_word", "second_word")).groupBy("first_word", "second_word")
             .agg(F.count("*").alias("count")).where(F.col("count") >= min_count))
    # A frequent word stands in many pairs, so both joins spread them by the other word.
    counted = join_spread(pairs, words.select(F.col("word").alias("first_word"), F.col("count").alias("first_count")), "first_word", "second_word")
    counted = join_spread(counted, words.select(F.col("word").alias("second_word"), F.col("count").alias("second_count")), "second_word", "first_word")
    exact = "decimal(18,0)"  # products of two counts pass 64 bits
    often = (F.col("count").cast(exact) * F.lit(total).cast(exact)
             >= (F.col("first_count") * min_lift).cast(exact) * F.col("second_count").cast(exact))
    lift = F.col("count").cast("double") * total / (F.col("first_count").cast("double") * F.col("second_count"))
    return counted.where(often).select("first_word", "second_word", "count", "first_count", "second_count", lift.alias("lift"))


def corpus_statistics(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Documents, tokens, distinct words and UTF-16 word lengths of a corpus, or of each group.

    Returns ``(*by, n_documents, n_tokens, n_words, avg_len, avg_len_exact)``. Document and
    token counts come from a row-wise pass; the vocabulary needs one shuffle on ``(*by, word)``.
    The two partial results are combined by a union and a sum instead of a join.
    """
    keys = list(by)
    tokens = word_tokens(F.col(text))
    doc_side = docs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum(F.size(tokens)).alias("n_tokens"),
    ).select(*keys, "n_documents", "n_tokens", F.lit(0).cast("long").alias("n_words"),
             F.lit(0).cast("long").alias("len_sum"))
    vocab = docs.select(*keys, F.explode(tokens).alias("word")).distinct()
    word_side = vocab.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum(utf16_length(F.col("word"))).alias("len_sum"),
    ).select(*keys, F.lit(0).cast("long").alias("n_documents"), F.lit(0).cast("long").alias("n_tokens"),
             "n_words", "len_sum")
    both = doc_side.unionByName(word_side).groupBy(*keys).agg(
        F.sum("n_documents").cast("long").alias("n_documents"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum("n_words").cast("long").alias("n_words"),
        F.sum("len_sum").cast("long").alias("len_sum"),
    )
    return both.select(
        *keys, "n_documents", "n_tokens", "n_words",
        F.when(F.col("n_words") > 0, F.expr("len_sum div n_words")).cast("long").alias("avg_len"),
        F.try_divide(F.col("len_sum").cast("double"), F.col("n_words")).alias("avg_len_exact"),
    )
