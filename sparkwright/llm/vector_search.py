"""Nearest neighbours by cosine through randomly rotated one-bit codes.

Each vector is scaled to length 1, rotated at random into ``bits`` dimensions and kept as the signs
of its coordinates plus one number, its inner product with those signs. Both give an unbiased
estimate of the cosine with any query and a bound on its error. Only vectors whose upper bound
reaches a query's k-th best so far are compared on the original components, which lie beside the codes.

Every query meets every code, in blocks: codes stay in the tasks that made them, and queries are sent to
them in rounds of bounded size. A task hands on no more than ``k`` vectors per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.stored import stored

BITS = 512
ERROR_WIDTH = 3.0  # standard deviations that the error bound allows for
QUERY_BLOCK, STRIPE = 1 << 10, 1 << 12
BLOCK_BYTES = 16 << 20  # original components of the vectors in one block
ROUND_BYTES = 64 << 20  # queries that are sent to all tasks at a time
PAIRS_AT_ONCE = 1 << 15  # pairs compared on their original components together

_BLOCK = "ids binary, values binary, scale binary, vectors binary"


def _rotation(size: int, bits: int) -> np.ndarray:
    """Orthonormal columns that lead from ``size`` to ``bits`` dimensions, the same on every machine."""
    bits = max(bits, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(1).standard_normal((bits, size)))[0].astype(np.float32)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    found = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, size: int, bits: int, rows: int, as_codes: bool) -> DataFrame:
    """Codes or rotated vectors of up to ``rows`` rows packed into one, with their originals."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _rotation(size, bits)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                unit = _matrix(part.column("v"), size)
                turned = unit.astype(np.float32) @ turn.T
                values = np.packbits(turned > 0, axis=1) if as_codes else turned
                scale = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in
                                       (np.asarray(part.column("id"), np.int64), values, scale.astype(np.float32), unit)],
                                      names=["ids", "values", "scale", "vectors"])

    return vectors.mapInArrow(pack, _BLOCK)


class _Nearest:
    """The ``k`` nearest vectors so far of each query of a block."""

    def __init__(self, queries: dict, k: int, size: int, width: int):
        self.ids = np.frombuffer(queries["q_ids"], np.int64)
        self.turned = np.frombuffer(queries["q_values"], np.float32).reshape(len(self.ids), -1)
        self.unit = np.frombuffer(queries["q_vectors"], np.float64).reshape(-1, size)
        self.k, self.width = k, width
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.floor = np.full(len(self.ids), -np.inf)

    def add(self, codes: dict) -> None:
        """Compare all vectors of a code block."""
        ids, scale = np.frombuffer(codes["ids"], np.int64), np.frombuffer(codes["scale"], np.float32)
        bits = np.frombuffer(codes["values"], np.uint8).reshape(len(ids), -1)
        unit = np.frombuffer(codes["vectors"], np.float64).reshape(len(ids), -1)
        error = (ERROR_WIDTH * np.sqrt(np.maximum(1 - scale ** 2, 0)) / scale / np.sqrt(self.width - 1)).astype(np.float32)
        for at in range(0, len(ids), STRIPE):
            to = min(at + STRIPE, len(ids))
            signs = np.unpackbits(bits[at:to], axis=1).astype(np.float32) * 2 - 1
            near = signs @ self.turned.T / (scale[at:to, None] * np.float32(np.sqrt(self.width)))
            near[ids[at:to, None] == self.ids[None, :]] = -np.inf
            low = near - error[at:to, None]
            floor = self.floor if to - at < self.k else np.maximum(self.floor, np.partition(low, to - at - self.k, axis=0)[to - at - self.k])
            v, q = np.nonzero((near + error[at:to, None] >= floor) & (near > -np.inf))
            exact = [np.einsum("ij,ij->i", unit[at + v[i:i + PAIRS_AT_ONCE]], self.unit[q[i:i + PAIRS_AT_ONCE]]) for i in range(0, len(v), PAIRS_AT_ONCE)]
            self._keep(q, ids[at + v], np.concatenate([*exact, np.zeros(0)]))

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query, found, score = np.r_[self.query, query], np.r_[self.found, found], np.r_[self.score, score]
        order = np.lexsort([found, -score, query])
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.found, self.score = query[best], found[order][best], score[order][best]
        full = rank == self.k - 1
        self.floor[query[full]] = score[order][full]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch([self.ids[self.query], self.found, self.score], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding",
                    bits: int = BITS) -> DataFrame:
    """The ``k`` rows of largest cosine for each row where ``is_query`` holds, itself left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query with fewer
    than ``k`` others gets them all. Vectors that are null, all zero, or hold a null or non-finite
    component take no part, nor do those of another length than most. Rows that share an id are
    taken as one vector, the first by its components. The search misses a true neighbour only where
    an estimate is off by more than ``ERROR_WIDTH`` standard deviations.
    """
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    clean = (vectors.select(F.col(id).cast("long").alias("id"), value.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(fine)
             .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    clean = stored(clean)
    usual = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 1
    clean = clean.where(F.size("v") == size)
    width = len(_rotation(size, bits))

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("v").orderBy("id")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = clean.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).select("id", "v").repartition(parts)
    codes = stored(_blocks(candidates, size, bits, max(BLOCK_BYTES // (8 * size), 1), True))
    blocks = stored(_blocks(clean.where("asks").select("id", "v"), size, bits, QUERY_BLOCK, False).withColumn("n", F.monotonically_increasing_id()))
    blocks = blocks.select("n", *[F.col(c).alias(f"q_{c}") for c in ("ids", "values", "vectors")])
    in_round = max(ROUND_BYTES // (QUERY_BLOCK * (4 * width + 8 * size)), 1)
    numbers = [r.n for r in blocks.select("n").orderBy("n").toLocalIterator()]  # one number per thousand queries

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest: dict[int, _Nearest] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if row["n"] not in nearest:
                    nearest[row["n"]] = _Nearest(row, k, size, width)
                nearest[row["n"]].add(row)
        for found in nearest.values():
            yield found.rows()

    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    for at in range(0, len(numbers), in_round):
        queries = F.broadcast(blocks.where(F.col("n").between(numbers[at], numbers[min(at + in_round, len(numbers)) - 1])))
        found = found.union(stored(codes.crossJoin(queries).mapInArrow(compare, schema)))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
