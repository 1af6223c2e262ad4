"""Descriptive tables over the current ratings, members and raw fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSCORE_KEYS = ("Overall", "Story", "Animation", "Sound", "Character", "Enjoyment")


def item_rating_summary(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, title, reviews, ratings, mean_rating, liked_share, reviewers per reviewed title."""
    per_item = ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        (F.sum(F.col("liked").cast("long")) / F.count("*")).alias("liked_share"),
        F.count_distinct("user_id").alias("reviewers"),
    )
    return per_item.join(items.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "reviews", "ratings", "mean_rating", "liked_share", "reviewers"
    )


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """user_id, reviews, ratings, mean_rating, liked, titles per reviewing member."""
    return ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sum(F.col("liked").cast("long")).alias("liked"),
        F.count_distinct("item_id").alias("titles"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """rating, count, share; missing ratings form the row with rating null."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("count"))
    # One row per distinct rating value: a handful of rows.
    total = F.sum("count").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select("rating", "count", (F.col("count") / total).alias("share"))


def most_reviewed(summary: DataFrame, n: int = 20) -> DataFrame:
    """rank, item_id, title, reviews: the n titles with most reviews (ties by item_id)."""
    top = summary.orderBy(F.col("reviews").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("reviews").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "reviews")


def top_rated_per_tag(items: DataFrame, summary: DataFrame, n: int = 10, min_ratings: int = 5) -> DataFrame:
    """tag, rank, item_id, title, mean_rating, ratings: best-rated titles of each tag."""
    qualified = summary.where(F.col("ratings") >= min_ratings).select("item_id", "mean_rating", "ratings")
    tagged = items.select("item_id", "title", F.explode(F.array_distinct("tags")).alias("tag")).join(qualified, "item_id")
    w = Window.partitionBy("tag").orderBy(F.round("mean_rating", 9).desc(), F.col("ratings").desc(), F.col("item_id").asc())
    return tagged.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "tag", "rank", "item_id", "title", "mean_rating", "ratings"
    )


def favorites_rating_agreement(favorites: DataFrame, best_pairs: DataFrame) -> DataFrame:
    """user_id, favorites, known, rated, liked per member with favourites."""
    members = favorites.select("user_id").distinct()
    fav = favorites.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(F.max("known").alias("known"))
    joined = fav.join(best_pairs.select("user_id", "item_id", "rating"), ["user_id", "item_id"], "left")
    per_user = joined.groupBy("user_id").agg(
        F.count("*").alias("favorites"),
        F.sum(F.col("known").cast("long")).alias("known"),
        F.count("rating").alias("rated"),
        F.sum(F.when(F.col("rating") >= 7, 1).otherwise(0)).cast("bigint").alias("liked"),
    )
    return members.join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("favorites", "known", "rated", "liked")]
    )


def co_liked_items(best_pairs: DataFrame, min_common: int = 3) -> DataFrame:
    """item_a < item_b liked by at least ``min_common`` common members."""
    liked = best_pairs.where(F.col("liked")).select("user_id", "item_id")
    a = liked.select("user_id", F.col("item_id").alias("item_a"))
    b = liked.select("user_id", F.col("item_id").alias("item_b"))
    return (
        a.join(b, "user_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("common"))
        .where(F.col("common") >= min_common)
    )


def review_edits(raw_reviews: DataFrame) -> DataFrame:
    """Reviews whose fetches differ in score or text, with first and last score.

    NaN equals NaN and null equals null, but a change from one to the other is an edit.  Both are
    reported as null.
    """

    def known(score: str) -> Column:
        return F.when(~F.isnan(score), F.col(score))

    fetches = raw_reviews.select(
        "uid", "crawled_at", "score", F.sha2(F.col("text"), 256).alias("text_hash")
    ).distinct()
    per = fetches.groupBy("uid").agg(
        F.count_distinct("crawled_at").alias("fetches"),
        F.count_distinct(F.struct("score", "text_hash")).alias("versions"),
        F.min_by(F.struct("score", "text_hash"), F.struct("crawled_at", "score", "text_hash")).alias("first"),
        F.max_by(F.struct("score", "text_hash"), F.struct("crawled_at", "score", "text_hash")).alias("last"),
        F.min("crawled_at").alias("first_at"),
        F.max("crawled_at").alias("last_at"),
    )
    return per.where(F.col("versions") > 1).select(
        F.col("uid").alias("review_id"), "fetches",
        known("first.score").alias("first_score"), known("last.score").alias("last_score"),
        "first_at", "last_at",
        (~F.col("first.text_hash").eqNullSafe(F.col("last.text_hash"))).alias("text_changed"),
    )


def parse_subscores(latest: DataFrame) -> DataFrame:
    """review_id, one int column per aspect, overall_matches."""
    cols = []
    for key in SUBSCORE_KEYS:
        raw = F.regexp_extract(F.col("scores"), rf"'{key}'\s*:\s*'([^']*)'", 1)
        present = F.col("scores").rlike(rf"'{key}'\s*:\s*'")
        value = F.when(present & raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int"))
        cols.append(value.alias(key.lower()))
    out = latest.select(F.col("uid").alias("review_id"), F.col("score"), *cols)
    matches = F.coalesce((~F.isnan("score")) & (F.col("overall").cast("double") == F.col("score")), F.lit(False))
    return out.select("review_id", *[k.lower() for k in SUBSCORE_KEYS], matches.alias("overall_matches"))


def daily_fetch_counts(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """table_name, day, fetches, keys, refetches for one raw table."""
    first = F.min("crawled_at").over(Window.partitionBy(key))
    rows = raw.select(key, "crawled_at").withColumn("__first", first)
    return rows.groupBy(F.to_date("crawled_at").alias("day")).agg(
        F.count("*").alias("fetches"),
        F.count_distinct(key).alias("keys"),
        F.sum(F.when(F.col("crawled_at") > F.col("__first"), 1).otherwise(0)).cast("bigint").alias("refetches"),
    ).select(F.lit(table_name).alias("table_name"), "day", "fetches", "keys", "refetches")


def column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, position, data_type, row_count, non_null for one table."""
    aggs = [F.count("*").alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(raw.columns)]
    one = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(raw.schema.fields)
    ])
    return one.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", F.col("e.position").cast("int").alias("position"),
        "e.data_type", "row_count", "e.non_null",
    )
