"""Deterministic pseudo-random numbers derived from row content.

Retried tasks and re-read partitions must draw the same numbers, otherwise a lost executor could
change a sample or a salt half-way through a job. Every draw is therefore a hash of the row's
identity and a seed, never ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_uniform(seed: int, key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of MD5(``"<seed>:<key>"``) over 2^32.

    The same formula is easy to state in SQL, so a sample drawn with it can be reproduced by any
    engine and does not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def hash_bucket(seed: int, buckets: int, *keys: Column) -> Column:
    """A bucket in [0, buckets) spread by a 64-bit hash of ``keys``."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(buckets)).cast("int")
