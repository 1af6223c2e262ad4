"""Exact, seeded samples and splits by hash order.

The rows chosen are those with the smallest seeded MD5 of their key.  To pick
exactly ``k`` rows without sorting the table on one partition, rows are first
counted per hash prefix (a small table of at most 16**digits counts); only the
prefix where the count crosses ``k`` is searched for the exact cut-off hash.
The selection is then a plain filter ``hash <= cut-off``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrank.functions.hashing import md5_prefix_number, seeded_md5

PREFIX_DIGITS = 4


def round_half_up(frac: float, n: int) -> int:
    """round(frac * n) with halves rounding up, computed exactly."""
    return math.floor(Fraction(str(frac)) * n + Fraction(1, 2))


def ceil_exact(frac: float, n: int) -> int:
    return math.ceil(Fraction(str(frac)) * n)


def hash_cutoff(df: DataFrame, h: Column, k: int | None = None, frac: float | None = None,
                rounding: str = "half_up", digits: int = PREFIX_DIGITS) -> tuple[str | None, int, int]:
    """(cut-off hash, k, n): the k-th smallest value of ``h``.

    Either ``k`` or ``frac`` is given; with ``frac`` the size is derived from
    the row count by ``rounding`` ('half_up' or 'ceil').  The hash values must be
    distinct (they are hashes of distinct keys).
    """
    hashed = df.select(h.alias("__h"))
    counts = (
        hashed.groupBy(md5_prefix_number(F.col("__h"), digits).alias("b")).count().collect()
    )
    counts = sorted((int(r["b"]), int(r["count"])) for r in counts)
    n = sum(c for _, c in counts)
    if k is None:
        k = round_half_up(frac, n) if rounding == "half_up" else ceil_exact(frac, n)
    k = max(0, min(k, n))
    if k == 0:
        return None, 0, n
    before = 0
    boundary = None
    for b, c in counts:
        if before + c >= k:
            boundary = b
            break
        before += c
    rem = k - before
    cutoff = (
        hashed.where(md5_prefix_number(F.col("__h"), digits) == F.lit(boundary))
        .orderBy("__h")
        .limit(rem)
        .agg(F.max("__h"))
        .first()[0]
    )
    return cutoff, k, n


def in_sample(h: Column, cutoff: str | None) -> Column:
    if cutoff is None:
        return F.lit(False)
    return h <= F.lit(cutoff)


def sample_fraction(df: DataFrame, key: str, frac: float = 0.2, seed: int = 1) -> DataFrame:
    """The round(frac * n) rows with the smallest md5('<key>:<seed>'); keys must be distinct."""
    h = seeded_md5(F.col(key), seed)
    cutoff, _, _ = hash_cutoff(df, h, frac=frac, rounding="half_up")
    return df.where(in_sample(h, cutoff))


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The n rows with the smallest md5('<key>:<seed>')."""
    h = seeded_md5(F.col(key), seed)
    cutoff, _, _ = hash_cutoff(df, h, k=n)
    return df.where(in_sample(h, cutoff))


def smallest_hash_key(df: DataFrame, key: str, seed: int) -> DataFrame:
    """One row: the key whose md5('<key>:<seed>') is smallest (an aggregation, no sort)."""
    h = seeded_md5(F.col(key), seed)
    return df.where(F.col(key).isNotNull()).agg(F.min(F.struct(h.alias("h"), F.col(key).alias("k"))).alias("m")).select(
        F.col("m.k").alias(key)
    )


def train_test_split(ratings: DataFrame, key: str = "review_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: the ceil(test * n) rows with the smallest md5('<key>:<seed>') are 'test'."""
    h = seeded_md5(F.col(key), seed)
    cutoff, _, _ = hash_cutoff(ratings, h, frac=test, rounding="ceil")
    return ratings.withColumn("split", F.when(in_sample(h, cutoff), "test").otherwise("train"))
