"""Seeded hash orders that Spark and other engines agree on.

``md5('<key>:<seed>')`` in lower-case hexadecimal gives every key a stable
pseudo-random rank that does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: Column, seed: int | str) -> Column:
    return F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))


def md5_prefix_number(h: Column, digits: int) -> Column:
    """The first ``digits`` hexadecimal characters of a hash, as a number."""
    return F.conv(F.substring(h, 1, digits), 16, 10).cast("long")


def user_bucket(user: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")
