"""Lists for members whose taste is unknown: popular titles, those like their favourites first.

Titles are ranked by popularity once for the whole catalogue and once for each cluster.  A member
reads the beginnings of the lists of their favourites' clusters, leaves out the favourites, and fills up from the list of the whole
catalogue.  Each beginning is as long as the member's favourites can make necessary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _beginnings(ranked: DataFrame, groups: list[str], length: int) -> DataFrame:
    """The first ``length`` titles of each group as an array, the most popular first."""
    # Ranked in several tasks first, since one group may hold most titles.
    order = [F.desc("popularity"), F.col("item_id")]
    part = ranked.withColumn("__part", F.pmod(F.xxhash64("item_id"), F.lit(64)))
    some = part.withColumn("__r", F.row_number().over(Window.partitionBy(*groups, "__part").orderBy(*order))).where(F.col("__r") <= length)
    best = some.withColumn("__r", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("__r") <= length)
    titles = F.sort_array(F.collect_list(F.struct((-F.col("popularity")).alias("down"), F.col("item_id"))))
    return best.groupBy(*groups).agg(titles.alias("titles"))


def recommend_popular(members: DataFrame, favorites: DataFrame, clusters: DataFrame, popularity: DataFrame,
                      items: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, item_id, from_favorites, popularity, title for every one of ``members`` (user_id).

    ``favorites`` (user_id, item_id) are titles of the catalogue, ``clusters`` is (item_id, cluster) and
    ``popularity`` (item_id, popularity).  Members without favourites all get the most popular titles.
    """
    ranked = clusters.join(popularity, "item_id", "left").select(
        "item_id", "cluster", F.coalesce("popularity", F.lit(0)).cast("bigint").alias("popularity"), F.lit(0).alias("__all"))
    known = favorites.join(clusters, "item_id").groupBy("user_id").agg(
        F.collect_set("item_id").alias("favorites"), F.collect_set("cluster").alias("own"))
    asked = members.select("user_id").distinct().join(known, "user_id", "left").select(
        "user_id", F.coalesce("favorites", F.array().cast("array<bigint>")).alias("favorites"), F.coalesce("own", F.array().cast("array<string>")).alias("own"))
    # No list is longer than twice one member's favourites, which fit in a cell of the members' table.
    most = asked.agg(F.max(F.size("favorites"))).first()[0] or 0
    by_cluster = _beginnings(ranked, ["cluster"], n + most)
    overall = _beginnings(ranked, ["__all"], 2 * (n + most)).withColumnRenamed("titles", "popular")

    def without(titles: Column, left_out: Column) -> Column:
        return F.filter(titles, lambda t: ~F.array_contains(left_out, t["item_id"]))

    near = asked.select("user_id", "favorites", F.explode("own").alias("cluster")).join(F.broadcast(by_cluster), "cluster")
    near = near.select("user_id", F.explode(F.slice(without(F.col("titles"), F.col("favorites")), 1, n)).alias("t"))
    near = near.groupBy("user_id").agg(F.slice(F.sort_array(F.collect_list("t")), 1, n).alias("near"))
    both = asked.join(near, "user_id", "left").withColumn("__all", F.lit(0)).join(F.broadcast(overall), "__all").withColumn(
        "near", F.coalesce("near", F.expr("filter(popular, t -> false)")))
    rest = without(without(F.col("popular"), F.col("favorites")), F.transform("near", lambda t: t["item_id"]))

    def marked(titles: Column, from_favorites: bool) -> Column:
        return F.transform(titles, lambda t: F.struct(t["item_id"].alias("item_id"), (-t["down"]).alias("popularity"), F.lit(from_favorites).alias("from_favorites")))

    whole = F.slice(F.concat(marked(F.col("near"), True), marked(rest, False)), 1, n)
    rows = both.select("user_id", F.posexplode(whole).alias("at", "t")).select("user_id", (F.col("at") + 1).cast("int").alias("rank"), "t.*")
    return rows.join(items.select("item_id", "title"), "item_id").select("user_id", "rank", "item_id", "from_favorites", "popularity", "title")
