"""Hash trees against a plain recursive one. All rows are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import manifest
from sparkwright.llm.postorder_log import node_places, tree_height


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the siblings before and after it on every level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = [d for d, _ in nodes[at:at + 8]]
            for j, (_, members) in enumerate(nodes[at:at + 8]):
                for i in members:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append((digest(*run), [i for _, members in nodes[at:at + 8] for i in members]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 64, 65, 73, 513, 600])
def test_places_follow_the_order_of_completion(n):
    height, order, width = tree_height(n), [], n

    def complete(level, node):
        if level:
            for child in range(node * 8, min(node * 8 + 8, -(-n // 8 ** (level - 1)))):
                complete(level - 1, child)
        order.append((level, node))

    complete(height, 0)
    for level in range(height + 1):
        places = node_places(level, np.arange(-(-width // 8 ** level)), n, height)
        assert [order[p] for p in places] == [(level, i) for i in range(len(places))]


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    monkeypatch.setattr(manifest, "BLOCK_OF_POSITION", f"position div {8 ** levels} as block")
    rows = [(i, f"g{i % 13}" if i % 3 else None, "clash") for i in range(700)] + [(5, "g5", "clash"), (5, "g5", "clash"), (None, "g5", "x"), (1, "é", "x")]
    table = spark.createDataFrame(rows, "id long, kind string, path string").withColumn("leaf", manifest.row_digest(F.col("id"), F.col("kind")))
    found = manifest.build_manifest(table.withColumnRenamed("path", "tree"), "kind", ["id"])
    got = [(r.id, r.kind, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found.collect()]

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, kind, _ in rows:
        groups.setdefault(kind, []).append((i is not None, i or 0, digest(value(i), value(kind)), i))
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(groups[k], key=lambda g: g[:3])]) for k in kinds]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    expected = [(g[3], k, subroot, root, tuple(path + top)) for k, (subroot, paths), top in zip(kinds, trees, tops)
                for g, path in zip(sorted(groups[k], key=lambda g: g[:3]), paths)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_changed_rows_do_not_lead_to_the_root(spark):
    table = spark.range(100).select("id", F.lit("all").alias("kind"), manifest.row_digest(F.col("id")).alias("leaf"))
    found = manifest.build_manifest(table, "kind", ["id"])
    changed = F.when(F.col("id") % 10 == 0, manifest.row_digest(F.col("id") + 1)).otherwise(F.col("leaf"))
    broken = found.where(manifest.fold_path(changed, F.col("path")) != F.col("root"))
    assert sorted(r.id for r in broken.collect()) == list(range(0, 100, 10))


def test_empty_table_has_no_proofs(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "id long, kind string, leaf string"), "kind", ["id"]).count() == 0
