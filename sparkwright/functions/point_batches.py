"""Points of an Arrow batch as a numpy matrix, and group means that merge over batches and tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VALUES_AT_ONCE = 1 << 20  # coordinates that are worked on together

Group = tuple[int, np.ndarray, float]  # points, mean, summed squared distance to the mean


def small_batches(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``VALUES_AT_ONCE`` coordinates, or of one point."""
    rows = max(VALUES_AT_ONCE // max(dims, 1), 1)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def point_matrix(features: pa.Array, dims: int) -> np.ndarray:
    """One row per point; fails unless every point has ``dims`` coordinates."""
    lengths = pc.fill_null(pc.list_value_length(features), -1).to_numpy(zero_copy_only=False)
    if (lengths != dims).any():
        raise ValueError(f"expected {dims} coordinates, found {int(lengths[lengths != dims][0])}")
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), dims)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every center."""
    out = np.empty((len(points), len(centers)))
    for j, center in enumerate(centers):
        apart = points - center
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def add_group(groups: dict[int, Group], key: int, group: Group) -> None:
    """Merge ``group`` into what is known of ``key``; equal points keep their exact mean and no spread."""
    if key not in groups:
        groups[key] = group
        return
    (n, mean, sse), (m, other, more) = groups[key], group
    apart = other - mean
    groups[key] = n + m, mean + apart * (m / (n + m)), sse + more + float(apart @ apart) * n * m / (n + m)


def add_points(groups: dict[int, Group], points: np.ndarray, keys: np.ndarray) -> None:
    """Add ``points`` to the groups that ``keys`` name."""
    order = np.argsort(keys, kind="stable")
    points, keys = points[order], keys[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True][:len(keys) + 1])
    for a, b in zip(cuts, cuts[1:]):
        part = points[a:b]
        mean = part[0] + (part - part[0]).mean(axis=0)
        apart = part - mean
        add_group(groups, int(keys[a]), (int(b - a), mean, float(np.einsum("ij,ij->", apart, apart))))


GROUPS_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType()),
                              T.StructField("mean", T.ArrayType(T.DoubleType())), T.StructField("sse", T.DoubleType())])


def group_rows(groups: dict[int, Group]) -> pa.RecordBatch:
    n, mean, sse = zip(*groups.values()) if groups else ([], [], [])
    return pa.record_batch([pa.array(list(groups), pa.int64()), pa.array(n, pa.int64()), pa.array([m.tolist() for m in mean], pa.list_(pa.float64())),
                            pa.array(sse, pa.float64())], names=GROUPS_SCHEMA.names)


def merge_groups(partial: DataFrame) -> DataFrame:
    """``key, n, mean, sse`` with one row per key from the rows of all tasks."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, Group] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                key, n, mean, sse = (batch.column(c)[row] for c in range(4))
                add_group(groups, key.as_py(), (n.as_py(), mean.values.to_numpy(), sse.as_py()))
        yield group_rows(groups)

    return partial.repartition("key").mapInArrow(merge, GROUPS_SCHEMA)


def label_groups(points: DataFrame, dims: int, label: str = "cluster") -> DataFrame:
    """``key, n, mean, sse`` of the points of every ``label``; each task sends one row per label it holds."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, Group] = {}
        for batch in small_batches(batches, dims):
            add_points(groups, point_matrix(batch.column(1), dims), batch.column(0).to_numpy())
        yield group_rows(groups)

    return merge_groups(points.select(label, "features").mapInArrow(collect, GROUPS_SCHEMA))
