"""Near-duplicate texts: documents whose sets of word n-grams have a Jaccard similarity of at least p.

Texts with equal sets collapse into one. The others meet in blocks, by keys that similar sets share:
each key joins the least of three random orders of a set. In every block the best connected document
leads, and its links are checked first, on the full sets; this settles groups of copies in linear
time. Blocks in which different components remain are searched with signature trees, and each pair
the trees leave possible is checked as well.

Two sets of similarity 0.75 share at least one of ``BLOCKS`` keys except with a chance of 2e-8, less
for more similar ones. Everything after the blocks is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components
from sparkwright.llm.signature_tree import bitmap, may_be_similar, possible_pairs
from sparkwright.llm.spread_joins import keep_possible
from sparkwright.llm.stored import stored
from sparkwright.llm.text_arrays import hash_words, in_pieces, mix, shingles

BLOCKS, ORDERS = 32, 3
TEXT_BYTES = 1 << 20  # texts whose sets a task compares together
BLOCK_CHUNK = 2000  # documents of one block that a task holds from either side
FEW = 8  # a block of no more documents is paired by a join, as a tree would be a single node

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, BLOCKS * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK_SEEDS = np.random.default_rng(6).integers(1, 1 << 62, BLOCKS, dtype=np.uint64)
_KEYS_AT_ONCE = 1 << 18


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    words = hash_words(texts, lower=True)
    grams, first = shingles(words.hash, words.first, n, whole_if_short=True)
    for a, b in zip(first, first[1:]):
        yield np.unique(grams[a:b])


def _block_keys(found: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    step = max(_KEYS_AT_ONCE // len(_FACTORS), 1)
    for at in range(0, len(found), step):
        np.minimum(least, (found[at:at + step, None] * _FACTORS).min(axis=0), out=least)
    keys = _BLOCK_SEEDS
    for part in mix(least).reshape(BLOCKS, ORDERS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, "text", TEXT_BYTES):
            rows = []
            for found in _sets(piece.column("text"), n):
                total = int(found.sum(dtype=np.uint64)), int(mix(found).sum(dtype=np.uint64))
                rows.append((len(found), np.array(total, np.uint64).tobytes(), _block_keys(found).view(np.int64), bitmap(found).tobytes())
                            if len(found) else (0, None, None, None))
            yield pa.record_batch([piece.column("id"), *[pa.array([r[i] for r in rows], t) for i, t in
                                   enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))]],
                                  names=["id", "size", "same", "keys", "bits"])

    return docs.mapInArrow(sign, "id long, size long, same binary, keys array<long>, bits binary")


def _linked(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full sets are similar enough."""
    pairs = stored(pairs)
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    hashed = docs.withColumn("place", F.xxhash64("id"))
    # Only texts that a pair names, and few others, are moved; their sets would take three times the room.
    texts = stored(keep_possible(hashed, wanted.select(F.xxhash64("id").alias("place")), "place").select("id", "text"))
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").sortWithinPartitions("a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            for piece in in_pieces(iter([batch]), "text_b", TEXT_BYTES):
                keep = []
                for i, y in enumerate(_sets(piece.column("text_b"), n)):
                    a = piece.column("a")[i].as_py()
                    if a != last:
                        last, x = a, next(_sets(piece.column("text_a").slice(i, 1), n))
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.record_batch([piece.column("a"), piece.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _tree_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that the trees of each block leave possible.

    ``members`` has ``key, id, size, bits, component, count, chunks``; a large block is cut into chunks, and
    every two of them meet in a task of their own.
    """
    few = members.where(F.col("count") <= FEW).select("key", "id", "size", "bits", "component")
    pairs = (few.toDF("key", "a", "size_a", "bits_a", "component_a").join(few.toDF("key", "b", "size_b", "bits_b", "component_b"), "key")
             .where("a < b and component_a <> component_b").dropDuplicates(["a", "b"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("bits_a", "bits_b")]
            near = may_be_similar(*bits, np.asarray(batch.column("size_a")) + np.asarray(batch.column("size_b")), percent)
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near))

    near = pairs.select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(compare, "a long, b long")

    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                          lambda other: F.struct(F.least(chunk, other).alias("i"), F.greatest(chunk, other).alias("j")))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["component", "size", "id"])
        bits = np.stack([np.frombuffer(b, np.uint64) for b in block["bits"]])
        found = possible_pairs(bits, block["size"].to_numpy(), pd.factorize(block["component"])[0], percent)
        ids = block["id"].to_numpy()[found]
        return pd.DataFrame({"a": ids.min(axis=1), "b": ids.max(axis=1)})

    return (members.where(F.col("count") > FEW).withColumn("task", F.explode(meeting)).select("key", "task.*", "id", "size", "bits", "component")
            .groupBy("key", "i", "j").applyInPandas(search, "a long, b long").union(near).distinct())


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id``: the size of each document's set and its component's smallest id.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A set holds
    the distinct runs of ``n`` words, or the whole of a shorter text; without words it is empty and
    linked with nothing, as are null texts. Ids must be integers; rows that share an id are taken as
    one node. Only the id and text columns are read.
    """
    read = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    signed = stored(_signatures(read, n))
    same = signed.where("size > 0").groupBy("same").agg(F.min_by(F.struct("id", "size", "keys", "bits"), "id").alias("r"))
    single = stored(same.select("r.id", "r.size", "r.keys", "r.bits", "same"))

    keyed = single.select("id", F.explode("keys").alias("key"))
    # Sums of a key are stored before its rows meet them, so that the rows of a frequent key can be spread.
    counts = stored(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    shared = stored(keep_possible(keyed, counts.select("key"), "key").join(counts, "key"))
    degree = shared.groupBy("id").agg(F.sum("members").alias("degree"))
    leaders = stored(shared.join(degree, "id").groupBy("key").agg(F.max(F.struct("degree", "id")).alias("leader")))
    first = (shared.join(leaders, "key").select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
             .where("a <> b").distinct())
    sizes = single.select("id", "size")
    first = stored(first.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
                   .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b"))
    links = stored(_linked(read, first, n, percent))

    settled = connected_components(links)
    placed = stored(shared.join(settled.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
    mixed = stored(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("count"))
                   .where("low < high").select("key", "count", F.ceil(F.col("count") / BLOCK_CHUNK).alias("chunks")))
    members = stored(placed.join(mixed, "key").join(single.select("id", "size", "bits"), "id"))
    rest = _tree_pairs(members, percent).join(first, ["a", "b"], "left_anti")
    links = links.union(_linked(read, rest, n, percent))

    # Documents with equal sets belong to the component of the one that stood for them.
    final = connected_components(links)
    whole = (single.select("id", "same").join(final.withColumnRenamed("node", "id"), "id", "left")
             .select("same", F.coalesce("component", "id").alias("component")))
    return (signed.select("id", "size", "same").join(whole, "same", "left")
            .select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
