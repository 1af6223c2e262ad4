"""From raw crawl fetches to the current items, users and ratings tables.

Every raw table holds one row per page fetch, with exact repeats and later
re-fetches.  The current state of a key is its latest fetch.  Deduplication is
an aggregation (``max`` of a struct led by the fetch time), so it combines
map-side before the shuffle instead of sorting every row in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrank.functions.lists import parse_list_literal

LIKE_THRESHOLD = 7.0


def dedup_keep_last(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order_by`` (then in the other columns).

    Rows that tie on ``order_by`` are broken by the remaining columns, so the
    choice never depends on partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_fields = [F.col(c).alias(f"__order{i}") for i, c in enumerate(order_by)]
    packed = F.max(F.struct(*order_fields, *[F.col(c) for c in others])).alias("__last")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) for c in df.columns if c in keys] + [F.col(f"__last.{c}").alias(c) for c in others]).select(*df.columns)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def like_flag(rating: Column, threshold: float = LIKE_THRESHOLD) -> Column:
    """rating >= threshold; a missing rating is not a like."""
    return F.coalesce(rating >= F.lit(threshold), F.lit(False))


def latest_animes(raw: DataFrame) -> DataFrame:
    """Latest fetch of each title, with the columns the catalogue uses."""
    return dedup_keep_last(raw.select("uid", "title", "synopsis", "genre", "crawled_at"), "uid", ["crawled_at"])


def items_from_latest(latest: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    cols = [
        F.col("uid").alias("item_id"),
        F.col("title"),
        F.col("synopsis").alias("text"),
        parse_list_literal(F.col("genre")).alias("tags"),
    ]
    if keep_crawled_at:
        cols.append(F.col("crawled_at"))
    return latest.select(*cols)


def load_items(raw_animes: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    """item_id, title, text, tags: one row per title from its latest fetch."""
    return items_from_latest(latest_animes(raw_animes), keep_crawled_at)


def load_users(raw_profiles: DataFrame) -> DataFrame:
    """user_id, favorites: one row per member name (compared exactly) from its latest fetch."""
    latest = dedup_keep_last(raw_profiles.select("profile", "favorites_anime", "crawled_at"), "profile", ["crawled_at"])
    return latest.select(
        F.col("profile").alias("user_id"),
        parse_list_literal(F.col("favorites_anime")).alias("favorites"),
    )


def latest_reviews(raw_reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["uid", "profile", "anime_uid", "score", "crawled_at"]
    if "crawled_at" not in cols:
        cols = cols + ["crawled_at"]
    return dedup_keep_last(raw_reviews.select(*cols), "uid", ["crawled_at"])


def ratings_from_latest(latest: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    rating = nan_to_null(F.col("score"))
    cols = [
        F.col("uid").alias("review_id"),
        F.col("profile").alias("user_id"),
        F.col("anime_uid").alias("item_id"),
        rating.alias("rating"),
        like_flag(rating).alias("liked"),
    ]
    if keep_crawled_at:
        cols.append(F.col("crawled_at"))
    return latest.select(*cols)


def load_ratings(raw_reviews: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    """review_id, user_id, item_id, rating, liked: one row per review from its latest fetch."""
    return ratings_from_latest(latest_reviews(raw_reviews), keep_crawled_at)


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings whose member, title and rating are all present."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def best_rating_per_pair(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """user_id, item_id, rating (largest of the pair), liked, reviews (rated reviews of the pair)."""
    return (
        usable_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"), F.count("*").alias("reviews"))
        .select("user_id", "item_id", "rating", like_flag(F.col("rating"), threshold).alias("liked"), "reviews")
    )


WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def user_favorites(users: DataFrame, items: DataFrame) -> DataFrame:
    """user_id, position, item_id, known: one row per favourite entry.

    An entry that is not a whole number gets a null item_id; ``known`` tells
    whether the id is in the catalogue.
    """
    exploded = users.select("user_id", F.posexplode("favorites").alias("pos", "entry"))
    trimmed = F.regexp_replace(F.col("entry"), r"(?U)^\s+|\s+$", "")
    item_id = F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("bigint"))
    fav = exploded.select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        item_id.alias("item_id"),
    )
    catalogue = items.select("item_id").distinct().withColumn("known", F.lit(True))
    return fav.join(catalogue, "item_id", "left").select(
        "user_id", "position", "item_id", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def restrict_ratings(ratings: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings whose title and member are both in the given tables (null keys never match)."""
    return ratings.join(items.select("item_id"), "item_id", "left_semi").join(
        users.select("user_id"), "user_id", "left_semi"
    ).select(*ratings.columns)
