"""Quarantine rules for current reviews and catalogue titles.

Each rule is a boolean column; the reasons of a row are the names of the rules
it breaks, exploded to one output row per (key, reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrank.functions.lists import parse_list_literal

BLANK = r"(?U)^\s*$"


def is_blank(c: Column) -> Column:
    return c.isNull() | c.rlike(BLANK)


def _explode_reasons(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda r: r.isNotNull())
    return df.select(F.col(key).alias(key), F.explode(reasons).alias("reason"))


def validate_reviews(latest: DataFrame, animes: DataFrame, profiles: DataFrame) -> DataFrame:
    """review_id, reason for every rule a review's latest fetch breaks."""
    known_items = animes.select(F.col("uid").alias("anime_uid")).distinct().withColumn("__ki", F.lit(True))
    known_users = profiles.select("profile").distinct().withColumn("__ku", F.lit(True))
    df = latest.join(known_items, "anime_uid", "left").join(known_users, "profile", "left")
    score = F.col("score")
    whole = (score == F.floor(score)) & (score >= 1) & (score <= 10)
    rules = {
        "no_user": is_blank(F.col("profile")),
        "no_item": F.col("anime_uid").isNull(),
        "no_score": score.isNull() | F.isnan(score),
        "score_range": score.isNotNull() & ~F.isnan(score) & ~whole,
        "unknown_item": F.col("anime_uid").isNotNull() & F.col("__ki").isNull(),
        "unknown_user": ~is_blank(F.col("profile")) & F.col("__ku").isNull(),
    }
    return _explode_reasons(df.withColumnRenamed("uid", "review_id"), "review_id", rules)


def validate_items(latest: DataFrame) -> DataFrame:
    """item_id, reason for titles unfit for the similarity and clustering stages."""
    text_hash = F.when(~is_blank(F.col("synopsis")), F.sha2(F.col("synopsis"), 256))
    df = latest.select("uid", "title", "synopsis", "genre", text_hash.alias("__th"))
    shared_text = df.where(F.col("__th").isNotNull()).groupBy("__th").agg(F.count("*").alias("__nt")).where(F.col("__nt") > 1)
    shared_title = df.groupBy("title").agg(F.count("*").alias("__nn")).where(F.col("__nn") > 1)
    flagged = df.join(shared_text, "__th", "left").join(shared_title, "title", "left")
    rules = {
        "no_text": is_blank(F.col("synopsis")),
        "no_tags": F.size(parse_list_literal(F.col("genre"))) == 0,
        "shared_text": F.col("__nt").isNotNull(),
        "shared_title": F.col("__nn").isNotNull(),
    }
    return _explode_reasons(flagged.withColumnRenamed("uid", "item_id"), "item_id", rules)
