"""Groups of similar items, found from buckets that similar items share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators.groups import connected_groups, sized, stored

def held_buckets(spark: SparkSession, buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (``bucket``, ``item``) whose bucket has at least two items, once each, with its smallest item ``low``."""
    shared = buckets.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low < high").drop("high")
    return buckets.join(sized(stored(spark, shared, "buckets")), "bucket").distinct()


def similar_groups(spark: SparkSession, held: DataFrame, comparer, near=None, finer=None, common: float = 0.0) -> DataFrame:
    """Groups of similar items, given buckets as ``held_buckets`` returns them; every similar pair shares one.

    ``comparer`` gets the table of all items (``item``) that share a bucket, and returns a function that
    keeps the similar ones of a table of pairs (``a``, ``b``), and a table of what is known of each ``item``.
    ``near`` is a cheap first test on the columns of that table for both sides (``x`` and ``y``).  First every item is compared with the smallest
    item of each of its buckets.  That settles a group of many near copies at the cost of its size.  Then
    all pairs that share a bucket but not yet a group are compared, so no link is missed.

    Buckets of loosely related items would make that many pairs.  ``finer`` avoids it: it is given the items that
    share a bucket with another group, with their ``leader`` and what is known of them.  It returns (``bucket``, ``item``,
    ``leader``, ``size``, ``rest``) with narrower buckets.  Similar items have at least ``common`` of their two sizes in common, and
    share a bucket in which the ``rest`` of each is no less than that.
    """
    held = stored(spark, held, "bucket-items")
    verify, marks = comparer(held.select("item").distinct())
    pairs = held.where("item > low").select(F.col("item").alias("a"), F.col("low").alias("b")).distinct()
    links = stored(spark, verify(pairs), "similar")
    groups = stored(spark, connected_groups(spark, links), "groups")

    # All items have met the smallest one of each of their buckets, so only the others are left to pair.
    known = held.where("item > low").join(sized(groups), "item", "left").select("bucket", "item", F.coalesce("leader", "item").alias("leader"))
    mixed = known.groupBy("bucket").agg(F.min("leader").alias("l"), F.max("leader").alias("h")).where("l < h").select("bucket")
    known = known.join(sized(stored(spark, mixed, "mixed-buckets")), "bucket")
    if finer:
        unsettled = stored(spark, known.select("item", "leader").distinct(), "open-items")
        rest = pairs_between_groups(stored(spark, finer(marks.join(sized(unsettled), "item")), "narrow-buckets"), common)
        return _joined(spark, groups, links, stored(spark, verify(rest), "similar"))
    known = stored(spark, known.join(sized(marks), "item") if near else known, "open-buckets")
    rest = known.alias("x").join(known.alias("y"), "bucket").where(
        (F.col("x.leader") != F.col("y.leader")) & (F.col("x.item") > F.col("y.item")) & (near("x", "y") if near else F.lit(True)))
    # Stored before they are compared, so that the buckets' shuffle files are gone when the items' texts are shuffled.
    rest = stored(spark, rest.select(F.col("x.item").alias("a"), F.col("y.item").alias("b")).distinct(), "open-pairs")
    return _joined(spark, groups, links, stored(spark, verify(rest), "similar"))


def pairs_between_groups(known: DataFrame, common: float) -> DataFrame:
    """(``a``, ``b``) for items of different leaders that share a bucket where the ``rest`` of each is at least ``common`` of both sizes.

    Leaders are paired first, so the items of one large group never meet each other.  The smallest size and the largest rest
    among a leader's items tell whether any of them can pass.
    """
    sides = known.groupBy("bucket", "leader").agg(F.min("size"), F.max("rest"))
    mixed = sides.toDF("bucket", "la", "sa", "ra").join(sides.toDF("bucket", "lb", "sb", "rb"), "bucket")
    enough = F.least("ra", "rb") >= common * (F.col("sa") + F.col("sb"))
    mixed = mixed.where((F.col("la") < F.col("lb")) & enough).select("bucket", "la", "lb")
    left, right = known.toDF("bucket", "a", "la", "sa", "ra"), known.toDF("bucket", "b", "lb", "sb", "rb")
    both = mixed.join(left, ["bucket", "la"]).join(right, ["bucket", "lb"])
    return both.where(enough).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _joined(spark: SparkSession, groups: DataFrame, links: DataFrame, more: DataFrame) -> DataFrame:
    if more.isEmpty():
        return groups
    return stored(spark, connected_groups(spark, links.union(more)), "groups")
