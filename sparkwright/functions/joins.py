"""Joins that spread the rows of a frequent key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.hashing import hash_bucket

PARTS = 16


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", parts: int = PARTS) -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per ``key``, copied to ``parts`` parts of each key.

    ``rows`` go to the part that a hash of ``spread_by`` names, so a key with a third of all rows still
    occupies that many tasks.
    """
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", hash_bucket(7, parts, F.col(spread_by))).join(copies, [key, "_part"], how).drop("_part")
