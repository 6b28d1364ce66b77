"""Corpus jobs over the ``doc_lines`` landing table of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import sketches
from sparkwright.operators import text as ops
from sparkwright.sources.documents import parse_documents
from sparkwright.sources.lines import read_lines, table_path

TABLE = "doc_lines"


def _docs(spark: SparkSession, tables_dir: str, partitions: int | None = None,
          keep_source: bool = False) -> DataFrame:
    return parse_documents(read_lines(spark, table_path(tables_dir, TABLE), partitions), keep_source)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as a document ``(doc_id, text)``, blank and repeated lines included."""
    return _docs(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, pos, word)`` for every token of every document."""
    return ops.tokenize(_docs(spark, tables_dir))


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_documents)``."""
    return ops.count_records(_docs(spark, tables_dir), "n_documents")


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, word, count)``."""
    return ops.document_term_counts(ops.tokenize(_docs(spark, tables_dir)))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` in one aggregation round."""
    return ops.word_count(ops.tokenize(_docs(spark, tables_dir)))


def word_count_salted(spark: SparkSession, tables_dir: str, buckets: int = 8, seed: int = 42) -> DataFrame:
    """``(word, count)`` through ``buckets`` hash buckets, then per word."""
    return ops.word_count_salted(ops.tokenize(_docs(spark, tables_dir)), buckets, seed)


def word_count_by_partition(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """``(word, count)`` summed per input partition first, then per word."""
    return ops.word_count_by_partition(_docs(spark, tables_dir), partitions)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_words)``: exact number of distinct words."""
    return ops.vocabulary_size(ops.word_count(ops.tokenize(_docs(spark, tables_dir))))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(avg_len, avg_len_exact)`` over the distinct words, in UTF-16 code units."""
    return ops.average_word_length(ops.word_count(ops.tokenize(_docs(spark, tables_dir))))


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """``(rank, word, count)`` of the ``n`` most frequent words."""
    return ops.top_words(ops.word_count(ops.tokenize(_docs(spark, tables_dir))), n)


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, n_distinct)`` per document."""
    return ops.document_lengths(_docs(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_docs, count)``."""
    return ops.document_frequency(_docs(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``(doc_id, rank, word, count, score)``: the ``n`` most characteristic words of each document."""
    return ops.document_keywords(_docs(spark, tables_dir), n)


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that belong together, with how much more often than by chance they meet."""
    return ops.corpus_phrases(_docs(spark, tables_dir))


def word_count_by_file_salted(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """``(file_name, word, count)`` through ``buckets`` hash buckets, then per file and word."""
    return ops.word_count_by_file_salted(ops.tokenize(_docs(spark, tables_dir, keep_source=True), keep=("doc_id", "file_name")), buckets)


def file_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, treated as a corpus of its own: documents, tokens, words, mean length."""
    stats = ops.corpus_statistics(_docs(spark, tables_dir, keep_source=True), by=("file_name",))
    return stats.select("file_name", "n_documents", "n_tokens", "n_words", "avg_len")


def word_count_report(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """The corpus statistics job: documents, tokens, vocabulary and mean distinct-word length.

    The vocabulary is counted three ways (one round, salted, per partition); the job fails when
    they disagree. All three and the statistics read the same spread input, whose exchange the
    planner reuses, and are combined in one final aggregation rather than joins.
    """
    docs = _docs(spark, tables_dir, partitions)
    stats = ops.corpus_statistics(docs)
    salted = ops.vocabulary_size(ops.word_count_salted(ops.tokenize(docs), partitions))
    by_part = ops.vocabulary_size(ops.word_count_by_partition(docs, partitions))
    combined = (stats.unionByName(salted.withColumnRenamed("n_words", "n_words_salted"), allowMissingColumns=True)
                .unionByName(by_part.withColumnRenamed("n_words", "n_words_partitioned"), allowMissingColumns=True)
                .agg(*[F.max(c).alias(c) for c in ("n_documents", "n_tokens", "n_words", "avg_len", "avg_len_exact",
                                                    "n_words_salted", "n_words_partitioned")]))
    agree = ((F.col("n_words") == F.col("n_words_salted")) & (F.col("n_words") == F.col("n_words_partitioned")))
    checked = F.when(agree, F.col("n_words")).otherwise(
        F.raise_error(F.lit("vocabulary sizes of the word-count strategies disagree")))
    return combined.select(
        F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        checked.cast("long").alias("n_words"), "avg_len", "avg_len_exact")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """``(n_words_estimate, n_documents)`` with a HyperLogLog++ sketch."""
    return sketches.approx_vocabulary_size(_docs(spark, tables_dir), relative_error)


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """``(word, count_estimate)`` of the heavy-hitter words, Misra-Gries in bounded memory."""
    return sketches.heavy_hitters(ops.tokenize(_docs(spark, tables_dir)), phi)


# Reference SQL (DuckDB dialect) over a view ``doc_lines``, stating the same results
# independently of the DataFrame code: tokens by string_split after the trailing-space rule,
# UTF-16 length as characters plus the characters beyond U+FFFF.
DOCUMENTS_SQL = r"""
SELECT line_id AS doc_id, file_name, regexp_replace(line, '\r$', '') AS text FROM doc_lines
"""

TOKEN_ARRAYS_SQL = rf"""
SELECT doc_id, file_name, text,
       CASE WHEN text = '' THEN ['']
            WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
FROM ({DOCUMENTS_SQL})
"""

TOKENS_SQL = rf"""
SELECT doc_id, file_name, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS word
FROM ({TOKEN_ARRAYS_SQL})
"""

UTF16_LENGTH_SQL = r"(length(word) + length(regexp_replace(word, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"

READ_DOCUMENTS_SQL = f"SELECT doc_id, text FROM ({DOCUMENTS_SQL})"

TOKENIZE_SQL = f"SELECT doc_id, pos, word FROM ({TOKENS_SQL})"

COUNT_DOCUMENTS_SQL = "SELECT count(*)::BIGINT AS n_documents FROM doc_lines"

DOCUMENT_TERM_COUNTS_SQL = f"SELECT doc_id, word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY doc_id, word"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY word"

VOCABULARY_SIZE_SQL = f"SELECT count(DISTINCT word)::BIGINT AS n_words FROM ({TOKENS_SQL})"

AVERAGE_WORD_LENGTH_SQL = f"""
SELECT (sum(len) // count(*))::BIGINT AS avg_len, sum(len)::DOUBLE / count(*) AS avg_len_exact
FROM (SELECT DISTINCT word, {UTF16_LENGTH_SQL.format()} AS len FROM ({TOKENS_SQL}))
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

DOCUMENT_LENGTHS_SQL = f"""
SELECT doc_id, len(tokens)::BIGINT AS n_tokens, len(list_distinct(tokens))::BIGINT AS n_distinct
FROM ({TOKEN_ARRAYS_SQL})
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY word
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH scored AS (
    SELECT doc_id, word, c.count, c.count * ln((SELECT count(*) FROM doc_lines)::DOUBLE / n_docs) AS score
    FROM ({DOCUMENT_TERM_COUNTS_SQL}) c JOIN ({DOCUMENT_FREQUENCY_SQL}) f USING (word))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INTEGER AS rank, word, count, score
FROM scored QUALIFY rank <= 10
"""

CORPUS_PHRASES_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL}),
     pairs AS (SELECT first_word, second_word, count(*)::BIGINT AS count
               FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY doc_id ORDER BY pos) AS second_word FROM ({TOKENS_SQL}))
               WHERE second_word IS NOT NULL GROUP BY ALL HAVING count(*) >= 5)
SELECT first_word, second_word, p.count, a.count AS first_count, b.count AS second_count,
       p.count::DOUBLE * (SELECT sum(count) FROM counts) / (a.count::DOUBLE * b.count) AS lift
FROM pairs p JOIN counts a ON a.word = first_word JOIN counts b ON b.word = second_word
WHERE p.count::HUGEINT * (SELECT sum(count) FROM counts) >= 2 * a.count::HUGEINT * b.count
"""

WORD_COUNT_BY_FILE_SALTED_SQL = f"SELECT file_name, word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY file_name, word"

WORD_COUNT_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM doc_lines)::BIGINT AS n_documents,
       (SELECT count(*) FROM ({TOKENS_SQL}))::BIGINT AS n_tokens,
       count(*)::BIGINT AS n_words,
       (sum(len) // count(*))::BIGINT AS avg_len,
       sum(len)::DOUBLE / count(*) AS avg_len_exact
FROM (SELECT DISTINCT word, {UTF16_LENGTH_SQL.format()} AS len FROM ({TOKENS_SQL}))
"""

FILE_VOCABULARY_SQL = f"""
WITH docs AS (SELECT file_name, count(*) AS n_documents FROM doc_lines GROUP BY file_name),
     toks AS (SELECT file_name, count(*) AS n_tokens FROM ({TOKENS_SQL}) GROUP BY file_name),
     words AS (SELECT file_name, count(*) AS n_words, sum(len) AS len_sum
               FROM (SELECT DISTINCT file_name, word, {UTF16_LENGTH_SQL.format()} AS len FROM ({TOKENS_SQL}))
               GROUP BY file_name)
SELECT d.file_name, d.n_documents::BIGINT AS n_documents, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(w.n_words, 0)::BIGINT AS n_words, (w.len_sum // w.n_words)::BIGINT AS avg_len
FROM docs d LEFT JOIN toks t USING (file_name) LEFT JOIN words w USING (file_name)
"""

STREAMING_VOCABULARY_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM doc_lines)::BIGINT AS n_documents, count(DISTINCT word)::BIGINT AS n_words
FROM ({TOKENS_SQL})
"""
