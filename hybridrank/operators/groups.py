"""Connected groups of linked items, for any number of items and any shape of group.

Links are rewired until every item points at the smallest one of its group: each item first hands its
larger neighbours to its smallest neighbour, then its smaller ones.  An item with very many links costs
only a minimum per task and a join that adaptive execution can split, never a list of its neighbours.
Each round is written to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.session import new_run_folder, release_shuffles


#: Rows that may be sent to every executor; a larger side is joined by shuffling.
BROADCAST_ROWS = 2_000_000


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored table of short rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(df) if df.count() <= rows else df


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back."""
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    release_shuffles(spark)
    return spark.read.parquet(path)


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(``item``, ``leader``) for every item in ``links`` (columns ``a`` and ``b``); the leader is its group's smallest item."""
    a, b = F.col("a"), F.col("b")
    edges = stored(spark, links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        larger = both.where("b > a").join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = stored(spark, smaller.where("a > b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(a.alias("item"), b.alias("leader")).union(edges.select(b, b).distinct())
        before = now
