"""Hot spots of points in the plane by density, whatever their number and shape.

A point is dense if one in ``parts`` of all points lies within ``radius``; dense points within ``radius`` of each
other share a hot spot. The plane is cut into cells of an eighth of the radius. Most pairs of cells lie wholly
within the radius of each other or wholly beyond, so that their counts settle them; only between cells at
the border are places compared. As every dense point has its share of all points around it, the cells that hold
some are at most about ``1000 * parts``, however many points there are, and the driver links them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 8  # cells along the radius
BLOCK = CELLS + 1  # cells along a block: all that lies within the radius is in the same or the next one


def _offsets() -> list[tuple[int, int, bool]]:
    """Steps from a cell to those with points within the radius; true if all of them are."""
    steps = range(-BLOCK, BLOCK + 1)
    near = [(dx, dy, math.hypot(abs(dx) + 1, abs(dy) + 1), math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0))) for dx in steps for dy in steps]
    slack = 1e-6  # rounding may put a point into the next cell
    return [(dx, dy, most <= CELLS - slack) for dx, dy, most, least in near if least <= CELLS + slack]


def _around(cells: DataFrame) -> DataFrame:
    """``cells`` once per cell ``jx, jy`` around each, with ``inside`` for those within the radius as a whole."""
    offsets = F.broadcast(cells.sparkSession.createDataFrame(_offsets(), "dx long, dy long, inside boolean"))
    return cells.crossJoin(offsets).withColumn("jx", F.col("ix") + F.col("dx")).withColumn("jy", F.col("iy") + F.col("dy")).drop("dx", "dy")


def _close(radius: float) -> Column:
    dx, dy = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    return dx * dx + dy * dy <= radius * radius


def _others(places: DataFrame, *columns: str) -> DataFrame:
    """``places`` as the far side of a join on ``jx, jy``."""
    return places.select(F.col("ix").alias("jx"), F.col("iy").alias("jy"), F.col("x").alias("other_x"), F.col("y").alias("other_y"), *columns)


def dense_places(places: DataFrame, radius: float, parts: int) -> DataFrame:
    """The rows of ``places`` (``x, y, ix, iy, n``) with one in ``parts`` of all points within ``radius``."""
    total = places.agg(F.sum("n")).first()[0] or 0
    cells = places.groupBy("ix", "iy").agg(F.sum("n").alias("n")).persist()
    block = [F.floor(F.col(c) / BLOCK).alias(b) for c, b in (("ix", "bx"), ("iy", "by"))]
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    crowded = (cells.groupBy(*block).agg(F.sum("n").alias("n")).withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
               .groupBy((F.col("bx") + F.col("dx")).alias("bx"), (F.col("by") + F.col("dy")).alias("by")).agg(F.sum("n").alias("n"))
               .where(F.col("n") * parts >= total).select("bx", "by"))  # at most 9 * parts blocks
    candidates = cells.select("ix", "iy", *block).join(F.broadcast(crowded), ["bx", "by"]).select("ix", "iy")
    counts = cells.select(F.col("ix").alias("jx"), F.col("iy").alias("jy"), "n")
    bounds = (_around(candidates).join(counts, ["jx", "jy"]).groupBy("ix", "iy")
              .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("sure"), F.sum("n").alias("most")).where(F.col("most") * parts >= total))
    judged = places.join(bounds.drop("most"), ["ix", "iy"]).persist()
    settled = F.col("sure") * parts >= total
    open_places = judged.where(~settled)
    border = _around(open_places.select("ix", "iy", "x", "y", "sure")).where(~F.col("inside"))
    counted = (border.join(_others(places, "n"), ["jx", "jy"]).where(_close(radius)).groupBy("x", "y", "sure").agg(F.sum("n").alias("more"))
               .where((F.col("sure") + F.col("more")) * parts >= total).select("x", "y"))
    return judged.where(settled).drop("sure").unionByName(open_places.drop("sure").join(counted, ["x", "y"], "left_semi"))


def _link(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the groups of ``a[i]`` and ``b[i]`` have become one, for every i; the lowest label stays."""
    while len(a) and (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        joined = label.copy()
        np.minimum.at(joined, label[a], low)
        np.minimum.at(joined, label[b], low)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        label = joined[label]
    return label


def link_cells(dense: DataFrame, radius: float) -> DataFrame:
    """``(ix, iy, hotspot)`` of each cell with dense places; a hot spot is named by its lowest ``first``."""
    spark = dense.sparkSession
    rows = dense.groupBy("ix", "iy").agg(F.min("first").alias("first")).orderBy("first").collect()
    at = {(r["ix"], r["iy"]): i for i, r in enumerate(rows)}  # in order of "first", so the lowest label names the hot spot
    label, border = np.arange(len(rows)), []
    for dx, dy, inside in _offsets():
        if (dx, dy) > (0, 0):
            pairs = [(i, at[x + dx, y + dy]) for (x, y), i in at.items() if (x + dx, y + dy) in at]
            if inside and pairs:
                label = _link(label, *np.array(pairs).T)
            elif pairs:
                border.append(np.array(pairs))
    unsure = np.concatenate(border) if border else np.empty((0, 2), int)
    unsure = unsure[label[unsure[:, 0]] != label[unsure[:, 1]]]
    if len(unsure):
        table = spark.createDataFrame([(rows[i]["ix"], rows[i]["iy"], rows[j]["ix"], rows[j]["iy"], i, j) for i, j in unsure.tolist()],
                                      "ix long, iy long, jx long, jy long, i int, j int")
        links = (dense.select("ix", "iy", "x", "y").join(table, ["ix", "iy"]).join(_others(dense), ["jx", "jy"]).where(_close(radius))
                 .select("i", "j").distinct().collect())
        if links:
            label = _link(label, *np.array([tuple(r) for r in links]).T)
    return spark.createDataFrame([(r["ix"], r["iy"], rows[k]["first"]) for r, k in zip(rows, label.tolist())], "ix long, iy long, hotspot long")


def find_hotspots(points: DataFrame, radius: float, parts: int = 500) -> DataFrame:
    """``(point_id, x, y, dense, hotspot)`` of points ``(point_id, features)`` with two finite coordinates.

    ``hotspot`` is the lowest id among the dense points of a hot spot; a point that is not dense gets the lowest
    hot spot with a dense point within ``radius``, or null. Points at the same place are equal and handled once.
    """
    points = points.select("point_id", (F.col("features")[0] + 0.0).alias("x"), (F.col("features")[1] + 0.0).alias("y"))
    side = radius / CELLS
    places = (points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("point_id").alias("first"))
              .withColumn("ix", F.floor(F.col("x") / side)).withColumn("iy", F.floor(F.col("y") / side)).persist())
    dense = dense_places(places, radius, parts).persist()
    cells = link_cells(dense, radius).persist()
    named = dense.join(cells, ["ix", "iy"]).select("x", "y", F.lit(True).alias("dense"), "hotspot")

    others = places.join(dense, ["x", "y"], "left_anti").select("x", "y", "ix", "iy")
    near = _around(cells).select(F.col("jx").alias("ix"), F.col("jy").alias("iy"), F.col("ix").alias("jx"), F.col("iy").alias("jy"), "hotspot", "inside")
    sure = near.where("inside").groupBy("ix", "iy").agg(F.min("hotspot").alias("sure")).persist()  # holds for all places of a cell
    lower = (near.where("not inside").join(sure, ["ix", "iy"], "left").where("sure is null or hotspot < sure")
             .select("ix", "iy", "jx", "jy", "hotspot"))  # places are compared only where that may change the answer
    compared = others.join(lower, ["ix", "iy"]).join(_others(dense), ["jx", "jy"]).where(_close(radius)).select("x", "y", "hotspot")
    beside = (others.join(sure, ["ix", "iy"]).select("x", "y", F.col("sure").alias("hotspot")).union(compared)
              .groupBy("x", "y").agg(F.min("hotspot").alias("hotspot")).select("x", "y", F.lit(False).alias("dense"), "hotspot"))
    return (points.join(named.union(beside).persist(), ["x", "y"], "left")
            .select("point_id", "x", "y", F.coalesce("dense", F.lit(False)).alias("dense"), "hotspot"))


def hotspot_summary(found: DataFrame) -> DataFrame:
    """``(hotspot, n_points, x, y)``: points and mean position of each hot spot."""
    return found.where("hotspot is not null").groupBy("hotspot").agg(F.count("*").alias("n_points"), F.avg("x").alias("x"), F.avg("y").alias("y"))
