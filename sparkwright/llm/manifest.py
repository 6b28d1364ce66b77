"""A Merkle tree over a dataset: one digest vouches for all rows, and a short proof for each of them.

Rows form one tree per group, in order, and the groups' roots form a tree above them. The leaves of a
group are dealt in aligned blocks of 4,096. Each block's builder writes its part of the tree as a log
(see :mod:`sparkwright.llm.postorder_log`); the roots of the blocks are the leaves of the next round,
until one is left. A proof joins the siblings that a row, its block, and its group have in their logs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.postorder_log import DIGEST, FAN_OUT, sibling_pairs, tree_height, write_log
from sparkwright.llm.stored import small_side, stored

BLOCK_LEVELS = 4
BLOCK = FAN_OUT ** BLOCK_LEVELS
BLOCK_OF_POSITION = f"position div {BLOCK} as block"
PATH = "array<struct<before string, after string>>"


def length_prefixed(value: Column) -> Column:
    """``value`` as text after its number of UTF-8 bytes and a colon, or ``-`` for null, so that joined values stay apart."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256, in hex, of the values of a row."""
    return F.sha2(F.concat(*[length_prefixed(v) for v in values]), 256)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in each group by ``order``, and the group's size ``n``.

    Rows are sorted over all tasks, so a group of any size is spread; only the counts per task and group
    are put in sequence. Null sorts first.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = stored(counts.withColumn("_before", before).withColumn("n", F.sum("_rows").over(whole)))
    return (placed.join(counts, (F.col("_task") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("position"), "n"))


def _write_logs(leaves: DataFrame) -> DataFrame:
    """One row per block of ``leaves (tree, position, n, leaf)``: the ``log`` and ``root`` of its part of the tree."""
    schema = "tree long, block long, n_blocks long, n_leaves long, height long, log binary, root string"

    def build(part: pa.Table) -> pa.Table:
        digests, n = part.sort_by("position").column("leaf").to_pylist(), part.column("n")[0].as_py()
        height = BLOCK_LEVELS if n > BLOCK else tree_height(n)
        log = write_log(digests, height)
        values = [part.column("tree")[0].as_py(), part.column("block")[0].as_py(), -(-n // BLOCK), len(digests), height, log, log[-DIGEST:].hex()]
        return pa.table([[v] for v in values], names=["tree", "block", "n_blocks", "n_leaves", "height", "log", "root"])

    leaves = leaves.selectExpr("tree", BLOCK_OF_POSITION, "position", "n", "leaf")
    return stored(leaves.groupBy("tree", "block").applyInArrow(build, schema))


def _write_rounds(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Leaves and logs of every round, until each tree has one root."""
    rounds = [(leaves, _write_logs(leaves))]
    while not rounds[-1][1].where("n_blocks > 1").isEmpty():
        roots = rounds[-1][1].select("tree", F.col("block").alias("position"), F.col("n_blocks").alias("n"), F.col("root").alias("leaf"))
        rounds.append((roots, _write_logs(roots)))
    return rounds


def _prove(leaves: DataFrame, logs: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` and ``path``; ``above (tree, block, subroot, path)`` leads on from their blocks."""
    leaves = leaves.selectExpr("*", BLOCK_OF_POSITION)
    pair = pa.struct([("before", pa.string()), ("after", pa.string())])

    def extract(part: pa.Table, log: pa.Table) -> pa.Table:
        block = log.to_pylist()[0]
        before, after, nodes = sibling_pairs(block["log"], block["n_leaves"], block["height"])
        rest = np.arange(len(before), len(before) + len(block["path"]))
        before, after = before + [p["before"] for p in block["path"]], after + [p["after"] for p in block["path"]]
        nodes = np.hstack([nodes, np.tile(rest, (len(nodes), 1))])[part.column("position").to_numpy() % BLOCK]
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(pair)).take(pa.array(nodes.ravel()))
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * nodes.shape[1], pa.int32()), pairs)
        return part.append_column("subroot", pa.array([block["subroot"]] * len(nodes), pa.string())).append_column("path", path)

    logs = logs.select("tree", "block", "n_leaves", "height", "log").join(above, ["tree", "block"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return leaves.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(extract, f"{schema}, subroot string, path {PATH}").drop("block")


def _prove_rounds(rounds: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The first round's leaves with their ``subroot`` and whole ``path``; ``above`` leads on from the last round's roots."""
    for leaves, logs in reversed(rounds[1:]):
        above = stored(_prove(leaves, logs, above).select("tree", F.col("position").alias("block"), "subroot", "path"))
    return _prove(*rounds[0], above)


def build_manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``path``, the proof of each row.

    ``leaf`` holds hex digests. Leaves of a group follow ``order``, equal ones the digest; groups follow
    their value, null first. Every eight nodes, or the fewer left at the end, have one parent, until one
    node is left; a single leaf is its own root. ``path`` holds, for each level, the siblings before and
    after the node on the way to the root. Repeated rows are leaves of their own; no rows give no rows.
    """
    columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(rows.columns)]
    # Written first, since sorting reads its input twice and digests may take whole texts.
    numbered = number_rows(stored(rows.select(F.col(group).alias("group"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                                       F.col(leaf).alias("leaf"), *columns)), "group", [*[f"o{i}" for i in range(len(order))], "leaf"])
    numbered = stored(numbered.select("group", "position", "n", "leaf", *[f"c{i}" for i in range(len(columns))]))
    groups = stored(number_rows(numbered.where("position = 0").select("group", F.lit(0).cast("long").alias("tree")), "tree", ["group"]))
    trees = groups.select(F.col("group").alias("named"), F.col("position").alias("tree"))
    leaves = stored(numbered.join(small_side(trees), F.col("group").eqNullSafe(F.col("named"))).drop("group", "named"))
    rounds = _write_rounds(leaves)
    subroots = rounds[-1][1].select(F.col("tree").alias("position"), F.col("root").alias("leaf"))
    tops = _write_rounds(groups.select("tree", "position", "n").join(subroots, "position"))
    root = tops[-1][1].select("root").first()
    last = tops[-1][1].select("tree", "block", F.lit("").alias("subroot"), F.array().cast(PATH).alias("path"))
    above = stored(_prove_rounds(tops, last).select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("block"),
                                                   F.col("leaf").alias("subroot"), "path"))
    return _prove_rounds(rounds, above).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(rows.columns)], "subroot",
                                               F.lit(root.root if root else None).cast("string").alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """SHA-256, in hex, of all siblings of a proof from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its proof lead to; it equals the manifest's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))
