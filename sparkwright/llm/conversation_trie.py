"""A trie of conversations: what they have in common from their first turn on.

Conversations are sorted by the ids of their turns over all tasks. Each task cuts its range into matrices
(see :mod:`sparkwright.llm.turn_trie`) and writes every node that lies within one. The nodes that may go on in a
neighbouring matrix, two paths for each, meet in a last small step.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.stored import stored
from sparkwright.llm.turn_trie import LEAST, Rows, Trie, conversation_cells, pad

MATRIX_CELLS = 1 << 19  # conversations times turns of the longest that are held at a time
IDS_AT_ONCE = 512  # conversation ids joined into one piece of text

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
RESULT = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string()), ("strand", pa.int64()), ("at", pa.int64()),
                    ("kind", pa.string()), ("turns", pa.binary()), ("cells", pa.binary())])
RESULT_DDL = ", ".join([*[f"{c} long" for c in NODE], "ends_sha256 string", "strand long", "at long", "kind string", "turns binary", "cells binary"])


def turn_id(role: Column, text: Column) -> Column:
    """128-bit id of a turn; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def conversation_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``, the ids and text sizes of each conversation in order.

    Turns follow ``turn``, null first, equal ones their ids, so that any order of the rows gives the same
    result. Repeated rows are turns of their own; rows without a ``conv_id`` are left out.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"), size.alias("size"))
    return table.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _rows(n: int, **columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in RESULT], schema=RESULT)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    """Sorted conversations in matrices of about ``MATRIX_CELLS``, or of one conversation that is longer."""
    ids, turns, sizes, width = [], [], [], 1

    def matrix() -> Rows:
        return pad(turns, [conversation_cells(c, s) for c, s in zip(ids, sizes)])

    for batch in batches:
        for conv, path, size in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), batch.column("sizes")):
            path = np.frombuffer(b"".join(path.as_py()), ">u8").astype(np.uint64).reshape(-1, 2)
            if ids and max(width, len(path) + 1) * (len(ids) + 1) > MATRIX_CELLS:
                yield matrix()
                ids, turns, sizes, width = [], [], [], 1
            ids.append(conv)
            turns.append(path)
            sizes.append(size.values.to_numpy())
            width = max(width, len(path) + 1)
    if ids:
        yield matrix()


def _nodes(trie: Trie, chosen: np.ndarray, **more: np.ndarray | list) -> pa.RecordBatch:
    nodes = np.flatnonzero(chosen)
    inner = trie.depth[nodes] > 0
    parent = np.full(len(nodes), -1)
    parent[inner] = trie.parents(nodes[inner])
    known = inner & ~trie.open[parent]
    return _rows(len(nodes), kind=["node"] * len(nodes), conv_id=trie.least[nodes], depth=trie.depth[nodes],
                 parent_conv_id=pa.array(trie.least[parent], mask=~known), n_convs=trie.members[nodes], n_children=trie.children[nodes],
                 n_leaves=trie.leaves[nodes], saved_tokens=trie.saved[nodes], **{k: v[parent] if k == "strand" else v for k, v in more.items()})


def _complete_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that lie within one matrix, the strands of all others, and the conversations that end at those, in pieces."""
    nothing = sha256(b"").hexdigest()
    for number, rows in enumerate(_matrices(batches)):
        trie = Trie(rows, closed=False)
        first_strand = (TaskContext.get().partitionId() << 32) + 2 * number
        strands, owner = trie.strands()
        last = trie.node[trie.lengths, np.arange(len(trie.lengths))]  # the node at which each conversation ends
        ids = rows.cells[LEAST, trie.order, 0]
        ends = dict.fromkeys(np.flatnonzero(trie.real & ~trie.open).tolist(), nothing)
        pieces = []
        cuts = np.flatnonzero(np.r_[True, last[1:] != last[:-1], True])
        for a, b in zip(cuts, cuts[1:]):
            node = int(last[a])
            if not trie.open[node]:
                ends[node] = sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
                continue
            for at in range(a, b, IDS_AT_ONCE):
                part = ids[at:min(at + IDS_AT_ONCE, b)].tolist()
                pieces.append((first_strand + int(owner[node]), int(trie.depth[node]), part[0], ",".join(map(str, part))))
        yield _nodes(trie, trie.real & ~trie.open, ends_sha256=list(ends.values()), strand=first_strand + owner)
        strand, at, conv, text = zip(*pieces) if pieces else [[]] * 4
        yield _rows(len(pieces), kind=["piece"] * len(pieces), strand=strand, at=at, conv_id=conv, ends_sha256=text)
        turns = [rows.turns[trie.order[row], :trie.lengths[row]].tobytes() for row, _ in strands]
        yield _rows(len(strands), kind=["strand"] * len(strands), strand=[first_strand + i for i in range(len(strands))], turns=turns,
                    cells=[c.tobytes() for _, c in strands])


def _joined_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the strands of all matrices, and which of them each cell of a strand belongs to."""
    strands = [(s, np.frombuffer(t, np.uint64).reshape(-1, 2), np.frombuffer(c, np.int64).reshape(6, -1))
               for b in batches for s, t, c in zip(*[b.column(c).to_pylist() for c in ("strand", "turns", "cells")])]
    if not strands:
        return
    names, turns, cells = zip(*strands)
    trie = Trie(pad(turns, cells), closed=True)
    yield _nodes(trie, trie.real, at=np.flatnonzero(trie.real))
    for row, name in enumerate(np.array(names)[trie.order].tolist()):
        path = trie.node[:trie.lengths[row] + 1, row]
        yield _rows(len(path), kind=["place"] * len(path), strand=[name] * len(path), depth=np.arange(len(path)), at=path, conv_id=trie.least[path])


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which come one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for at, text in zip(batch.column("at").to_pylist(), batch.column("text").to_pylist()):
            if at != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = at, sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["at", "ends"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names=["at", "ends"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conversations (conv_id, turns)``; ids must be distinct and not null.

    ``turns`` holds ``id`` and ``size`` of each turn, as :func:`conversation_turns` gives them. A node
    stands for a distinct sequence of first turns, the root for none. It has the smallest ``conv_id`` of its
    members and of its parent's, their number ``n_convs``, its ``n_children``, the childless nodes below it
    ``n_leaves`` (itself if it has none), ``saved_tokens``, the bytes that storing shared turns once saves
    from here on, and ``ends_sha256`` of the ids of conversations that end here, ascending, joined by
    commas. A conversation without turns belongs to the root only; no conversations give no nodes.

    A task holds a conversation whole, as 24 bytes a turn. The last step holds the first and last
    conversation of every matrix.
    """
    paths = conversations.select("conv_id", F.col("turns.id").alias("turns"), F.col("turns.size").alias("sizes"))
    ranged = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(ranged.mapInArrow(_complete_nodes, RESULT_DDL))
    joined = stored(found.where("kind = 'strand'").repartition(1).mapInArrow(_joined_nodes, RESULT_DDL))
    places = joined.where("kind = 'place'").select("strand", F.col("depth").alias("place_depth"), F.col("at").alias("node"), F.col("conv_id").alias("least"))

    pieces = found.where("kind = 'piece'").select("strand", F.col("at").alias("place_depth"), "conv_id", F.col("ends_sha256").alias("text"))
    ends = (pieces.join(places, ["strand", "place_depth"]).select(F.col("node").alias("at"), "conv_id", "text")
            .repartition("at").sortWithinPartitions("at", "conv_id").select("at", "text").mapInArrow(_joined_ends, "at long, ends string"))
    on_strands = (joined.where("kind = 'node'").join(ends, "at", "left")
                  .select(*NODE, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

    nodes = found.where("kind = 'node'")
    below = nodes.where("parent_conv_id is null").withColumn("place_depth", F.col("depth") - 1).join(places, ["strand", "place_depth"])
    parent = [F.col("least").alias(c) if c == "parent_conv_id" else F.col(c) for c in NODE]
    return (nodes.where("parent_conv_id is not null").select(*NODE, "ends_sha256")
            .unionByName(below.select(*parent, "ends_sha256")).unionByName(on_strands))
