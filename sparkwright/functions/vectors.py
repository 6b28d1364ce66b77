"""Vector expressions over ``array<double>`` columns.

Centers are kept in one array constant, and higher-order functions loop over it, so the generated code does
not depend on the center values or on their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_center(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """``struct(dist, cluster)`` of the nearest center; ties go to the lowest center number."""
    return nearest_in(features, F.lit([[float(x) for x in c] for c in centers]))


def distances_to(features: Column, centers: Column) -> Column:
    """Array of squared distances from ``features`` to each center of an array column."""
    return F.transform(centers, lambda c: F.aggregate(F.zip_with(features, c, lambda x, y: (x - y) * (x - y)),
                                                      F.lit(0.0), lambda acc, e: acc + e))


def nearest_in(features: Column, centers: Column) -> Column:
    """``struct(dist, cluster)`` of the nearest center of an ``array<array<double>>`` column."""
    dists = distances_to(features, centers)
    return F.array_min(F.transform(dists, lambda d, j: F.struct(d.alias("dist"), j.alias("cluster"))))


def require_dims(features: Column, dims: int) -> Column:
    """``features`` unchanged, or a job failure when a point does not have ``dims`` coordinates."""
    return (F.when(F.size(features) != F.lit(dims),
                   F.raise_error(F.concat(F.lit(f"expected {dims} coordinates, found "),
                                          F.size(features).cast("string"))))
            .otherwise(features))
