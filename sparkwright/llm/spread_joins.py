"""Joins whose load stays even although a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 27  # bits that mark keys; sent to every task as at most 16 MB
HEAVY_GROUPS = 1000  # a group with more than this part of all rows is heavy, so there are fewer heavy ones


def keep_possible(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose 64-bit hash ``column`` may be among ``keys``, a table with the same column.

    The keys are marked in a bitmap of fixed size, so no row is moved and no key is heavy. No match is
    lost; some other rows stay, more of them the more keys there are. Null matches nothing.
    """
    bit = F.pmod(F.col(column), F.lit(BITMAP_BITS)) + 1
    marks = (keys.select(bit.alias("_bit")).where("_bit is not null").groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(_byte, cast(_place % 8 as int)) & 1") == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket")
            .withColumn("_place", place).withColumn("_byte", byte).where(marked).select(*rows.columns))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, id: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, a stored table of one row per ``key`` and its ``size`` in rows.

    The few groups that hold more than a thousandth of all grouped rows are sent to every task; the rest
    are shuffled, and rows that have found their group are dealt by their ``id`` instead of their key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    columns = [c for c in groups.columns if c != key]
    heavy = groups.where(F.col(size) * HEAVY_GROUPS > total).select(key, F.struct(*columns).alias("_heavy"))
    rest = groups.where(F.col(size) * HEAVY_GROUPS <= total).select(key, F.lit(0).alias("_part"), F.struct(*columns).alias("_rest"))
    part = F.when(F.col("_heavy").isNull() & F.col(key).isNotNull(), 0).otherwise(F.pmod(F.xxhash64(id), F.lit(1 << 20)).cast("int") + 1)
    found = F.coalesce("_heavy", "_rest")
    return (rows.join(F.broadcast(heavy), key, "left").withColumn("_part", part).join(rest, [key, "_part"], "left")
            .select(*rows.columns, *[found[c].alias(c) for c in columns]))
