"""Each job of this package over the tables of a folder, as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import conversation_trie, decontamination, exact_dedup, line_dedup, manifest, mixing, ngram_join, page_text, personal_data, quality, substring_dedup, token_counts, vector_search
from sparkwright.llm.stored import stored
from sparkwright.sources.lines import table_path

SPACED_WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MAX_REPEATS = 3.0
GRADES = 3
KEEP_CHANCE = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def word_count(text: str = "text"):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1, ... takes.

    The mix is as large as the corpus; no source gives more than three times its words.
    """
    docs = stored(_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size")))
    targets = mixing.source_targets(docs, SOURCE_WEIGHTS, MAX_REPEATS)
    return (mixing.mix_sources(docs, targets)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie inside passages of benchmark items, and the items found."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document under the 32k piece vocabulary; flags those over 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     token_counts.default_model_file("piece_bpe_32k.model"), limit=4096)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Labels as grades: 0 poor text, 1 good but toxic text, 2 good and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` with their expected grade, their chance of the top grade, and whether selection keeps them."""
    model = quality.train_quality(docs, document_ratings(_table(spark, tables_dir, "labels")), GRADES)
    return quality.grade_texts(docs, model).withColumn("keep", F.col("top_chance") >= KEEP_CHANCE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected grade, its chance of the top grade, and whether selection keeps it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return graded_documents(spark, tables_dir, docs).select("doc_id", "expected_grade", "top_chance", "keep")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth embedding."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    text = page_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document, as counts and spans."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("rule_spans", 256).alias("base_sha256"), "spans")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in passages of 35 words or more that occur elsewhere, and what is left."""
    return substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("runs")


def copied_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the blocks of lines that an earlier document already holds."""
    found = line_dedup.remove_copied_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, copies that differ in white space only included."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a hash tree of the table, and whether the copy at hand still fits the tree.

    A third of the documents, chosen by a hash of their id, is checked with the letters A-Z of the text in
    lower case, so that the check has changes to find.
    """
    docs = _table(spark, tables_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = manifest.row_digest(*values, F.col("text"))
    found = F.when(chosen, manifest.row_digest(*values, changed)).otherwise(leaf)
    proved = manifest.build_manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")), "lang", ["doc_id"])
    folded = manifest.fold_path(F.col("found"), F.col("path"))
    return (proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def branched_conversations(table: DataFrame) -> DataFrame:
    """Conversations that go on from an earlier one, as regenerated answers do.

    Conversation ``c`` starts with the first turns of conversation ``c - c % 5``, up to eight of them by a hash
    of ``c``, and keeps its own turns after that number.
    """
    turns = conversation_trie.conversation_turns(table)
    first = turns.select(F.col("conv_id").alias("base"), F.slice("turns", 1, 8).alias("head"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int")
    own = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    return (turns.join(first, F.expr("base = conv_id - conv_id % 5"), "left")
            .select("conv_id", F.concat(F.coalesce(F.slice("head", F.lit(1), shared), F.slice("turns", 1, 0)), own).alias("turns")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct beginning of the branched conversations, with what storing shared turns once would save."""
    return conversation_trie.prefix_trie(branched_conversations(_table(spark, tables_dir, "conversations")))
