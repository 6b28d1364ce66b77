"""Finding benchmark passages in training texts by winnowing.

Of the hashes of ``k`` consecutive words, each run of ``window - k + 1`` gives up its smallest. Any
``window`` words that two texts share hold the same run, so both texts give up the same hash: no
shared passage of that length is missed, though only a fraction of all hashes is joined. Texts with
a hit are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.stored import small_side, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters, A-Z in lower case; null has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), lambda w: w != "")


def _runs(hashes: str, n: int, combine) -> Column:
    """``combine`` of every ``n`` consecutive elements of the array column ``hashes``."""
    whole = F.col(hashes)
    firsts = F.slice(whole, 1, F.greatest(F.size(whole) - (n - 1), F.lit(0)))
    return F.transform(firsts, lambda x, i: combine(x, *[F.get(whole, i + j) for j in range(1, n)]) if n > 1 else combine(x))


def _hashed(texts: DataFrame, id: str, text: str, name: str) -> DataFrame:
    return (texts.select(F.col(id).alias(name), plain_words(F.col(text)).alias("words"))
            .select(name, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))


def _winnowed(texts: DataFrame, window: int, k: int, name: str, words_too: bool) -> DataFrame:
    """One row per text and fingerprint; ``words_too`` adds the hash of each word."""
    grams = texts.withColumn("grams", _runs("hashes", k, F.xxhash64))
    prints = F.array_distinct(_runs("grams", window - k + 1, F.least))
    return grams.select(name, F.explode(F.array_union(prints, "hashes") if words_too else prints).alias("print"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, k: int = 5, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document inside passages of ``items``: ``id, n_words, n_hit, item_ids``.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item that has
    words. ``item_ids`` lists the items found, as strings in ascending order, and is empty for a
    clean document. Null and empty texts have no words. Items with a null id count as item "null".
    Every row of ``docs`` gives a row; rows with the same id share their hits. Only the id and text
    columns are read.
    """
    hashed = _hashed(items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                                  F.col(item_text).alias("text")), "item", "text", "item")
    hashed = stored(hashed.withColumn("length", F.least(F.size("hashes"), F.lit(window))).where("length > 0").distinct())
    lengths = sorted(r["length"] for r in hashed.select("length").distinct().collect())  # window values at most
    passages = stored(_windows(hashed, "item", lengths).where("length = item_length").select("item", "length", "passage").distinct())

    long_items, short_items = hashed.where(F.col("length") == window), hashed.where(F.col("length") < window)
    # A short item has no full run to winnow; its largest word hash leads to the documents that may hold it.
    keys = (_winnowed(long_items.select("item", "hashes"), window, k, "item", False).select("print")
            .union(short_items.select(F.array_max("hashes").alias("print"))).distinct())
    prints = _winnowed(_hashed(docs, id, text, "doc"), window, k, "doc", any(n < window for n in lengths))
    suspects = stored(prints.join(small_side(stored(keys)), "print", "left_semi").select("doc").distinct())

    read = docs.select(F.col(id).alias("doc"), F.col(text).alias("text")).join(small_side(suspects), "doc", "left_semi")
    hits = (_windows(_hashed(read, "doc", "text", "doc"), "doc", lengths)
            .join(small_side(passages), ["length", "passage"]).select("doc", "start", "length", "item"))
    found = stored(hits)
    spans = found.groupBy("doc", "start").agg((F.col("start") + F.max("length")).alias("end"))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("doc").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).cast("long").alias("n_hit")))
    named = (found.select("doc", "item").distinct().groupBy("doc").agg(F.array_sort(F.collect_list("item")).alias("item_ids")))
    result = stored(covered.join(named, "doc"))
    counted = docs.select(F.col(id).alias("doc"), F.size(plain_words(F.col(text))).cast("long").alias("n_words"))
    return (counted.join(small_side(result), "doc", "left")
            .select(F.col("doc").alias(id), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def _windows(texts: DataFrame, name: str, lengths: list[int]) -> DataFrame:
    """Hashes of all runs of ``lengths`` words, with where they start."""
    if not lengths:
        return texts.select(name, F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("passage"),
                            F.lit(0).alias("item_length")).limit(0)
    item_length = "length" if "length" in texts.columns else F.lit(0)
    texts = texts.withColumn("item_length", F.col(item_length) if isinstance(item_length, str) else item_length)
    parts = [texts.select(name, "item_length", F.posexplode(_runs("hashes", n, F.xxhash64)).alias("start", "passage"))
             .select(name, "start", F.lit(n).alias("length"), "passage", "item_length") for n in lengths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
