"""Jobs that turn raw fetches into current tables, describe them and keep them current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators import prepare, summaries, validate
from hybridrank.operators.upsert import read_upserted, upsert_latest
from hybridrank.plans.pipeline import Pipeline
from hybridrank.session import new_run_folder
from hybridrank.sources.files import csv_scan, csv_sink, materialize
from hybridrank.sources.raw import KEYS, read_raw

ITEMS_SCHEMA = "item_id bigint, title string, text string, tags array<string>"
MERGE_CUTOFF = "2020-04-29 00:00:00"


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue: one row per title from its latest fetch, genres as a tag array."""
    return Pipeline(spark, data_dir).items()


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current member table with favourite title ids kept as text."""
    return Pipeline(spark, data_dir).users()


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings: one row per review from its latest fetch, with a liked flag."""
    return Pipeline(spark, data_dir).ratings()


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of current reviews that cannot serve as a clean rating, one row per reason."""
    latest = prepare.latest_reviews(read_raw(spark, data_dir, "reviews"))
    out = validate.validate_reviews(latest, read_raw(spark, data_dir, "animes"), read_raw(spark, data_dir, "profiles"))
    return materialize(spark, out, new_run_folder(spark, "quarantined_reviews"))


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles whose text or genres cannot feed the similarity and clustering stages."""
    latest = prepare.latest_animes(read_raw(spark, data_dir, "animes"))
    return materialize(spark, validate.validate_items(latest), new_run_folder(spark, "flagged_items"))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and type and non-null count per column, of each raw table."""
    parts = [summaries.column_profile(read_raw(spark, data_dir, t), t) for t in ("animes", "profiles", "reviews")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles, members, reviews, reviewed titles, reviewers, rated pairs and raw row counts."""
    animes = read_raw(spark, data_dir, "animes")
    profiles = read_raw(spark, data_dir, "profiles")
    reviews = read_raw(spark, data_dir, "reviews")
    a = animes.agg(F.count_distinct("uid").alias("titles"), F.count("*").alias("animes_rows"))
    p = profiles.agg(F.count_distinct("profile").alias("members"), F.count("*").alias("profiles_rows"))
    r = reviews.agg(
        F.count_distinct("uid").alias("reviews"), F.count_distinct("anime_uid").alias("reviewed_titles"),
        F.count_distinct("profile").alias("reviewers"), F.count("*").alias("reviews_rows"),
    )
    latest = prepare.latest_reviews(reviews, ["uid", "profile", "anime_uid"])
    pairs = latest.where(F.col("profile").isNotNull() & F.col("anime_uid").isNotNull()).select(
        "profile", "anime_uid").distinct().agg(F.count("*").alias("rated_pairs"))

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("bigint").alias("value")) for c in df.columns
        ])).alias("e")).select("e.measure", "e.value")

    return rows(a).unionByName(rows(p)).unionByName(rows(r)).unionByName(rows(pairs))


def daily_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and UTC crawl day: fetches, distinct keys and re-fetches of known keys."""
    parts = [summaries.daily_fetch_counts(read_raw(spark, data_dir, t), t, KEYS[t]) for t in ("animes", "profiles", "reviews")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews fetched more than once whose score or text changed, with first and last score."""
    return summaries.review_edits(read_raw(spark, data_dir, "reviews").select("uid", "score", "text", "crawled_at"))


def parse_subscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six aspect scores of each current review as numbers."""
    latest = prepare.latest_reviews(read_raw(spark, data_dir, "reviews"), ["uid", "score", "scores"])
    return summaries.parse_subscores(latest)


def checkpoint_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the items table as a headed CSV folder and read it back with a declared schema."""
    from pyspark.sql.types import _parse_datatype_string

    items = Pipeline(spark, data_dir).items()
    folder = new_run_folder(spark, "items_csv")
    csv_sink(items, folder)
    return csv_scan(spark, folder, _parse_datatype_string(ITEMS_SCHEMA))


def _merge_job(spark: SparkSession, raw: DataFrame, build, key: str, cutoff: str, name: str) -> DataFrame:
    table = new_run_folder(spark, name)
    before = raw.where(F.col("crawled_at") < F.to_timestamp(F.lit(cutoff)))
    after = raw.where(F.col("crawled_at") >= F.to_timestamp(F.lit(cutoff)))
    upsert_latest(spark, table, build(before), key)
    batch = build(after)
    upsert_latest(spark, table, batch, key)
    # Merging the same batch again leaves the table unchanged.
    upsert_latest(spark, table, batch, key)
    return read_upserted(spark, table)


def merge_item_updates(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Upsert late and re-crawled title fetches into an items table built from earlier fetches."""
    raw = read_raw(spark, data_dir, "animes")
    out = _merge_job(spark, raw, lambda df: prepare.load_items(df, keep_crawled_at=True), "item_id", cutoff, "merge_items")
    return out.select("item_id", "title", "text", "tags", "crawled_at")


def merge_rating_updates(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Upsert edited and late review fetches into a ratings table built from earlier fetches."""
    raw = read_raw(spark, data_dir, "reviews")
    out = _merge_job(spark, raw, lambda df: prepare.load_ratings(df, keep_crawled_at=True), "review_id", cutoff,
                     "merge_ratings")
    return out.select("review_id", "user_id", "item_id", "rating", "liked", "crawled_at")
