"""Mixing sources to target weights by Pareto order sampling.

A source that is to give ``r`` times its words takes ``floor(r)`` whole copies of every document.
The rest is a sample: each document draws a random number, its odds are divided by the odds of its
inclusion, and documents enter in ascending order of this ratio as long as they fit into the words
still missing; the last place goes to the document whose size fits the remaining gap best. The size
of the sample is thus fixed although documents differ in their chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.stored import small_side, stored

BINS = 1 << 16  # first cut of a source's order; only one bin per source is then sorted


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float, source: str = "source") -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``sizes`` has a ``source`` and a ``size`` per document. Sources in order of their names, null
    last, weigh ``weights`` in turn and share the total size by weight. No target exceeds
    ``max_repeats`` times its source's size; what is cut goes to the other sources by weight.
    """
    by_source = stored(sizes.groupBy(F.col(source).alias("source")).agg(F.sum("size").cast("long").alias("source_size")))
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    most = F.col("source_size") * F.lit(float(max_repeats))
    # Filled in order of size per weight, a source is full as long as its most is below its share.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (by_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("most", most).withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def _bin(ratio: Column) -> Column:
    return F.least(F.floor(ratio / (1 + ratio) * BINS), F.lit(BINS - 1)).cast("int")


def mix_sources(docs: DataFrame, targets: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size",
                preference: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix holds each row.

    ``targets`` comes from :func:`source_targets`. ``preference`` names a positive column that
    multiplies a document's odds; null or not positive counts as 1. The words taken from a source
    miss its target by at most half a document, or more where rows with the same id repeat, which
    share one draw. A null or zero size takes nothing towards the target. Null sources form one
    source. Reruns agree, as draws are hashes of ids. Columns of ``docs`` named like a result are
    replaced; all others stay.
    """
    out = ("source_size", "target", "copies")
    docs = docs.select([c for c in docs.columns if c not in out])
    per_source = small_side(stored(targets.select(F.col("source").alias("_source"), "source_size", "target")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.least(F.greatest(share - F.floor(share), F.lit(1e-12)), F.lit(1 - 1e-12))
    liked = F.lit(1.0) if preference is None else F.when(F.col(preference) > 0, F.col(preference)).otherwise(F.lit(1.0))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = draw / (1 - draw) / (chance / (1 - chance) * liked)
    ranked = (docs.join(per_source, F.col(source).eqNullSafe(F.col("_source")))
              .withColumn("_whole", F.floor(share)).withColumn("_ratio", ratio))

    slim = stored(ranked.select("_source", F.col(id).alias("_id"), F.coalesce(F.col(size), F.lit(0)).alias("_size"), "_ratio",
                                (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_missing")))
    ascending = Window.partitionBy("_source").orderBy("_bin")
    bins = (slim.groupBy("_source", _bin(F.col("_ratio")).alias("_bin"))
            .agg(F.sum("_size").alias("_words"), F.max("_missing").alias("_missing"))
            .withColumn("_below", F.sum("_words").over(ascending) - F.col("_words"))
            .where((F.col("_below") < F.col("_missing")) & (F.col("_below") + F.col("_words") >= F.col("_missing")))
            .groupBy(F.col("_source").alias("_cut_source")).agg(F.min("_bin").alias("_cut"), F.min_by("_below", "_bin").alias("_below")))
    within = Window.partitionBy("_source").orderBy("_ratio", "_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (slim.join(small_side(stored(bins)), F.col("_source").eqNullSafe(F.col("_cut_source")) & (_bin(F.col("_ratio")) == F.col("_cut")))
            .withColumn("_so_far", F.col("_below") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .withColumn("_in", F.col("_so_far") + F.col("_size") <= F.col("_missing"))
            .groupBy(F.col("_source").alias("_cut_source"))
            .agg(F.min("_cut").alias("_cut"), F.max(F.when(F.col("_in"), F.struct("_ratio", "_id"))).alias("_last"),
                 (F.min("_missing") - F.min("_below") - F.coalesce(F.sum(F.when(F.col("_in"), F.col("_size"))), F.lit(0))).alias("_gap")))
    cuts = stored(cuts)

    def sampled(key: str) -> Column:
        at_cut = F.col("_last").isNotNull() & (F.struct("_ratio", F.col(key).alias("_id")) <= F.col("_last"))
        return (_bin(F.col("_ratio")) < F.col("_cut")) | ((_bin(F.col("_ratio")) == F.col("_cut")) & at_cut)

    off = F.abs(F.col("_size") - F.col("_gap"))
    extra = (slim.join(small_side(cuts), F.col("_source").eqNullSafe(F.col("_cut_source")))
             .where(~sampled("_id") & (off < F.col("_gap")))
             .groupBy(F.col("_source").alias("_extra_source")).agg(F.min_by("_id", F.struct(off, "_ratio", "_id")).alias("_extra")))
    cuts = cuts.join(extra, F.col("_cut_source").eqNullSafe(F.col("_extra_source")), "left").drop("_extra_source")
    joined = ranked.join(small_side(stored(cuts)), F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
    copies = F.col("_whole") + (F.coalesce(sampled(id), F.lit(False)) | F.coalesce(F.col("_extra") == F.col(id), F.lit(False))).cast("long")
    return joined.select(*docs.columns, "source_size", "target", copies.alias("copies"))
