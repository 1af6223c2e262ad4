"""Streaming maintenance of the ratings and items tables, the quarantine and rolling counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators import prepare
from hybridrank.operators.upsert import read_upserted, upsert_latest
from hybridrank.operators.validate import is_blank
from hybridrank.session import named_run_folder, path_exists
from hybridrank.sources.raw import read_raw, stream_raw

LATENESS = "60 days"


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def maintain_latest(spark: SparkSession, data_dir: str, table: str, build, key: str, folder: str,
                    max_files: int | None = None) -> DataFrame:
    """Stream ``table``, upsert each batch, reduced by ``build``, into ``folder``/table, and return that table."""
    target = f"{folder}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, target, build(batch), key)

    _run(stream_raw(spark, data_dir, table, max_files), handle, f"{folder}/checkpoint")
    current = read_upserted(spark, target)
    return build(read_raw(spark, data_dir, table).limit(0)) if current is None else current


def stream_upsert_ratings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ratings table kept current from a stream of review fetches."""
    folder = folder or named_run_folder(spark, "stream_ratings")
    current = maintain_latest(spark, data_dir, "reviews", lambda b: prepare.load_ratings(b, keep_crawled_at=True),
                              "review_id", folder)
    return current.select("review_id", "user_id", "item_id", "rating", "liked")


def stream_catalog_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The items table kept current from a stream of title fetches."""
    folder = folder or named_run_folder(spark, "stream_items")
    current = maintain_latest(spark, data_dir, "animes", lambda b: prepare.load_items(b, keep_crawled_at=True),
                              "item_id", folder)
    return current.select("item_id", "title", "text", "tags")


def _review_reasons(batch: DataFrame, known_items: DataFrame, known_users: DataFrame) -> DataFrame:
    latest = prepare.latest_reviews(batch)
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
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()]), lambda r: r.isNotNull())
    return df.select(F.col("uid").alias("review_id"), "crawled_at", reasons.alias("reasons"))


def stream_quarantine_reviews(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The quarantine of bad current reviews kept up to date from a stream of review fetches.

    The maintained table holds each review's latest fetch with the reasons it
    fails; a later fetch replaces the reasons, so fixed reviews leave.
    """
    folder = folder or named_run_folder(spark, "stream_quarantine")
    known_items = read_raw(spark, data_dir, "animes").select(F.col("uid").alias("anime_uid")).distinct() \
        .withColumn("__ki", F.lit(True)).cache()
    known_users = read_raw(spark, data_dir, "profiles").select("profile").distinct().withColumn("__ku", F.lit(True)).cache()
    current = maintain_latest(spark, data_dir, "reviews", lambda b: _review_reasons(b, known_items, known_users),
                              "review_id", folder)
    known_items.unpersist()
    known_users.unpersist()
    return current.select("review_id", F.explode("reasons").alias("reason"))


def stream_item_rating_stats(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-title review and rating counts and mean rating, maintained from a stream with edits corrected.

    Each batch writes its change to the per-title sums (new winning fetches
    counted in, the fetches they replace counted out) under its batch id,
    before the ratings state is upserted.  A replayed batch finds its change
    already written and only repeats the idempotent upsert.
    """
    folder = folder or named_run_folder(spark, "stream_item_stats")
    state = f"{folder}/ratings"
    deltas = f"{folder}/deltas"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"{deltas}/batch_id={batch_id}"
        incoming = prepare.load_ratings(batch, keep_crawled_at=True)
        if not path_exists(spark, f"{part}/_SUCCESS"):
            inc = incoming.select("review_id", "item_id", "rating", "crawled_at")
            known = read_upserted(spark, state)
            if known is None:
                old = inc.limit(0)
            else:
                old = known.select(*inc.columns).join(inc.select("review_id"), "review_id", "left_semi")
            merged = prepare.dedup_keep_last(old.unionByName(inc), "review_id", ["crawled_at"])
            change = merged.withColumn("__sign", F.lit(1)).unionByName(old.withColumn("__sign", F.lit(-1)))
            delta = change.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
                F.sum("__sign").alias("reviews"),
                F.sum(F.when(F.col("rating").isNotNull(), F.col("__sign")).otherwise(0)).alias("ratings"),
                F.sum(F.coalesce(F.col("rating"), F.lit(0.0)) * F.col("__sign")).alias("rating_sum"),
            )
            delta.write.mode("overwrite").parquet(part)
        upsert_latest(spark, state, incoming, "review_id")

    _run(stream_raw(spark, data_dir, "reviews"), handle, f"{folder}/checkpoint")
    if not path_exists(spark, deltas):
        return spark.createDataFrame([], "item_id bigint, reviews bigint, ratings bigint, mean_rating double")
    sums = spark.read.parquet(deltas).groupBy("item_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))
    return sums.where(F.col("reviews") > 0).select(
        "item_id", F.col("reviews").cast("bigint"), F.col("ratings").cast("bigint"),
        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
    )


def stream_daily_review_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Review fetches and distinct reviews per UTC crawl day, accepting fetches up to 60 days late.

    A streaming aggregation per (day, review) with a 60-day watermark hands over
    a day's pairs once, when its lateness window has closed, and then drops them from its state.  Closed
    days are written under the id of their batch, so a repeated batch writes the same again.  Days that are
    still open are counted from the fetches that have arrived.
    """
    folder = folder or named_run_folder(spark, "stream_daily_counts")
    closed = f"{folder}/closed"
    stream = stream_raw(spark, data_dir, "reviews").withWatermark("crawled_at", LATENESS)
    per_pair = stream.groupBy(F.window("crawled_at", "1 day").alias("w"), "uid").agg(F.count("*").alias("fetches"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy(F.to_date(F.col("w.start")).alias("day")).agg(F.sum("fetches").alias("fetches"), F.count("*").alias("reviews"))
        days.write.mode("overwrite").parquet(f"{closed}/batch_id={batch_id}")

    _run(per_pair, handle, f"{folder}/checkpoint")
    fetched = read_raw(spark, data_dir, "reviews").select(F.to_date("crawled_at").alias("day"), "uid").where("day is not null")
    done = spark.createDataFrame([], "day date, fetches bigint, reviews bigint")
    if path_exists(spark, closed):
        done = spark.read.schema(done.schema).parquet(closed).select(*done.columns)
    still_open = fetched.join(done.select("day"), "day", "left_anti").groupBy("day", "uid").agg(F.count("*").alias("n"))
    return done.unionByName(still_open.groupBy("day").agg(F.sum("n").alias("fetches"), F.count("*").alias("reviews")))
