"""Sketch-based summaries for catalogues too large to count exactly.

Distinct reviewers use HyperLogLog++ (``approx_count_distinct``) for titles with
many reviews; the others are counted exactly, which costs less than a sketch.
Quantiles use ``percentile_approx`` (a mergeable quantile summary), whose answers
are actual rating values.  Heavy titles come from a frequent-items sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_BELOW = 200
# Counters of the frequent-items sketch.
TRACKED_ITEMS = 8192


def approx_distinct_reviewers(ratings: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """item_id, reviewers: HLL++ estimate of distinct members, exact for titles with few ratings."""
    rated = ratings.where(F.col("item_id").isNotNull()).select("item_id", "user_id")
    many = rated.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") >= exact_below).select("item_id")
    large = rated.join(many, "item_id", "left_semi").groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).alias("reviewers"))
    small = rated.join(many, "item_id", "left_anti").groupBy("item_id").agg(F.count_distinct("user_id").alias("reviewers"))
    return large.unionByName(small).select("item_id", F.col("reviewers").cast("bigint").alias("reviewers"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """item_id, ratings, q1, median, q3 per title."""
    rated = ratings.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("item_id").agg(F.count("*").alias("ratings"), q.alias("q")).select(
        "item_id", "ratings", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def heavy_items(ratings: DataFrame, phi: float = 0.01, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """item_id, share for titles holding at least ``phi`` of the rows, in one pass.

    Each task keeps a frequent-items sketch of at most ``tracked`` counters, whatever the number of titles.  Its estimates
    are never below the true counts and exceed them by at most 3.5 / ``tracked`` of all rows, so no heavy title is missed.
    """
    most = math.ceil(1 / (0.9 * phi))
    found = ratings.where(F.col("item_id").isNotNull()).agg(
        F.expr(f"approx_top_k(item_id, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(phi) * F.col("n")).select(
        F.col("t.item").alias("item_id"), (F.col("t.count") / F.col("n")).alias("share"))
