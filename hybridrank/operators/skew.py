"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` counts rows per key on the large side.  Keys above
``rows_per_task`` are hot: their large-side rows are spread over as many salt
values as they need, and the other side's rows for those keys are copied once
per salt.  There is at most one hot key for every ``rows_per_task`` rows of the
large side, so the table of hot keys is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 200_000


def hot_keys(big: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    counts = big.groupBy(*keys).agg(F.count("*").alias("__rows"))
    return counts.where(F.col("__rows") > F.lit(rows_per_task)).select(
        *keys, F.ceil(F.col("__rows") / F.lit(rows_per_task)).cast("int").alias("__salts"))


def salted_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                salt_by: list[str] | None = None, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` split across tasks.

    ``how`` is 'inner' or 'left' (big on the left).  ``salt_by`` names the
    big-side columns hashed to pick a salt (default: all of them).
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot = F.broadcast(hot_keys(big, keys, rows_per_task))
    salt_cols = [F.col(c) for c in (salt_by or big.columns)]
    b = big.join(hot, keys, "left").withColumn(
        "__salt",
        F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*salt_cols), F.col("__salts"))).cast("int"),
    ).drop("__salts")
    s = small.join(hot, keys, "left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1))
    ).drop("__salts")
    return b.join(s, keys + ["__salt"], how).drop("__salt")
