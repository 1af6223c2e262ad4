"""Properties of whole jobs over the given tables."""

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from hybridrank.plans import catalog, insights, modeling
from hybridrank.plans.pipeline import Pipeline
from hybridrank.streaming import jobs as streaming


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_csv_checkpoint_equals_items(spark, odd):
    assert diff(rows(catalog.checkpoint_items_csv(spark, odd)), rows(catalog.load_items(spark, odd))) == ""


def test_merges_equal_full_loads(spark, odd):
    items = catalog.merge_item_updates(spark, odd)
    assert diff(rows(items.drop("crawled_at")), rows(catalog.load_items(spark, odd))) == ""
    ratings = catalog.merge_rating_updates(spark, odd)
    assert diff(rows(ratings.drop("crawled_at")), rows(catalog.load_ratings(spark, odd))) == ""


def test_streams_equal_batch_and_restart_adds_nothing(spark, odd, scratch):
    folder = f"{scratch}/ratings"
    first = rows(streaming.stream_upsert_ratings(spark, odd, folder))
    again = rows(streaming.stream_upsert_ratings(spark, odd, folder))
    assert diff(first, rows(catalog.load_ratings(spark, odd))) == ""
    assert diff(again, first) == ""
    assert diff(rows(streaming.stream_catalog_upsert(spark, odd)), rows(catalog.load_items(spark, odd))) == ""
    assert diff(rows(streaming.stream_quarantine_reviews(spark, odd)), rows(catalog.validate_reviews(spark, odd))) == ""
    stats = streaming.stream_item_rating_stats(spark, odd, f"{scratch}/stats")
    summary = insights.item_rating_summary(spark, odd).select("item_id", "reviews", "ratings", "mean_rating")
    assert diff(rows(stats), rows(summary)) == ""
    assert diff(rows(streaming.stream_item_rating_stats(spark, odd, f"{scratch}/stats")), rows(summary)) == ""
    daily = catalog.daily_fetch_counts(spark, odd).where("table_name = 'reviews'").select(
        "day", "fetches", F.col("keys").alias("reviews"))
    assert diff(rows(streaming.stream_daily_review_counts(spark, odd)), rows(daily)) == ""


def test_streams_read_folder_tables_in_several_batches(spark, odd, scratch):
    data = f"{scratch}/tables"
    # Dealt by fetch time, latest first, so that later batches bring older fetches and edits meet out of order.
    for table in ("animes", "reviews"):
        raw = spark.read.parquet(f"{odd}/{table}.parquet")
        raw.repartitionByRange(4, F.desc("crawled_at")).write.parquet(f"{data}/{table}.parquet")
    assert diff(rows(streaming.stream_upsert_ratings(spark, data)), rows(catalog.load_ratings(spark, data))) == ""
    assert diff(rows(streaming.stream_catalog_upsert(spark, data)), rows(catalog.load_items(spark, data))) == ""
    stats = rows(streaming.stream_item_rating_stats(spark, data))
    assert stats and diff(stats, rows(insights.item_rating_summary(spark, data).select("item_id", "reviews", "ratings", "mean_rating"))) == ""


def test_days_are_written_once_they_are_closed(spark, sf001, scratch):
    folder = f"{scratch}/days"
    counts = {r.day: (r.fetches, r.reviews) for r in streaming.stream_daily_review_counts(spark, sf001, folder).collect()}
    last = max(counts)
    closed = spark.read.parquet(f"{folder}/closed").collect()
    assert closed and len({r.day for r in closed}) == len(closed)
    assert all((last - r.day).days >= 60 and counts[r.day] == (r.fetches, r.reviews) for r in closed)


def test_upsert_stopped_before_its_switch_loses_nothing(spark, scratch, monkeypatch):
    from hybridrank.operators import upsert

    def batch(*rows_):
        return spark.createDataFrame(list(rows_), "id long, crawled_at long, value string")

    table = f"{scratch}/upserted"
    assert upsert.read_upserted(spark, table) is None
    upsert.upsert_latest(spark, table, batch(), "id")
    assert upsert.read_upserted(spark, table).count() == 0
    upsert.upsert_latest(spark, table, batch((1, 1, "a"), (2, 5, "b"), (None, 1, "n")), "id")
    before = {(1, 1, "a"), (2, 5, "b"), (None, 1, "n")}

    def stop(*_):
        raise KeyboardInterrupt

    newer = batch((1, 2, "c"), (2, 4, "late"), (3, 1, "d"))
    with monkeypatch.context() as m:
        m.setattr(upsert, "publish_file", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_latest(spark, table, newer, "id")
    assert set(map(tuple, upsert.read_upserted(spark, table).collect())) == before
    for _ in range(2):
        upsert.upsert_latest(spark, table, newer, "id")
        assert set(map(tuple, upsert.read_upserted(spark, table).collect())) == {(1, 2, "c"), (2, 5, "b"), (3, 1, "d"), (None, 1, "n")}


def test_review_edits_tell_nan_from_null(spark):
    # Made-up fetches: one review goes from NaN to null, one stays NaN.
    from datetime import datetime

    from hybridrank.operators.summaries import review_edits

    fetches = [(1, datetime(2020, 1, 1), float("nan"), "a"), (1, datetime(2020, 1, 2), None, "a"),
               (2, datetime(2020, 1, 1), float("nan"), "b"), (2, datetime(2020, 1, 2), float("nan"), "b")]
    found = review_edits(spark.createDataFrame(fetches, "uid long, crawled_at timestamp, score double, text string")).collect()
    assert [(r.review_id, r.first_score, r.last_score, r.text_changed) for r in found] == [(1, None, None, False)]


def test_recommender_laws(spark, sf001):
    p = Pipeline(spark, sf001)
    scale = p.scale_row()
    for variant in ("cluster_text", "cluster", "text"):
        recs = p.recs(variant)
        assert recs.where(F.col("item_id") == F.col("seed_id")).count() == 0
        bad = recs.where((F.col("predicted") < scale.min_rating) | (F.col("predicted") > scale.max_rating)).count()
        assert bad == 0
        gaps = recs.groupBy("user_id", "seed_id").agg(F.max("rank").alias("m"), F.count("*").alias("c")).where(
            F.col("m") != F.col("c")).count()
        assert gaps == 0


def test_sketches_within_their_bounds(spark, sf001):
    exact = {r.item_id: r for r in insights.item_rating_summary(spark, sf001).collect()}
    est = {r.item_id: r.reviewers for r in insights.approx_distinct_reviewers(spark, sf001).collect()}
    assert set(est) == set(exact)
    for i, e in est.items():
        true = exact[i].reviewers
        if true <= 100:
            assert e == true
        else:
            assert abs(e - true) <= 0.2 * true
    ratings = catalog.load_ratings(spark, sf001).where("rating IS NOT NULL AND item_id IS NOT NULL").collect()
    by_item = {}
    for r in ratings:
        by_item.setdefault(r.item_id, []).append(r.rating)
    for r in insights.approx_rating_quantiles(spark, sf001).collect():
        vals = sorted(by_item[r.item_id])
        assert r.ratings == len(vals) and r.q1 <= r.median <= r.q3
        assert vals[0] <= r.q1 and r.q3 <= vals[-1]
    rated = {i: r.reviews for i, r in exact.items()}
    total = sum(rated.values())
    heavy = {r.item_id: r.share for r in insights.approx_heavy_items(spark, sf001).collect()}
    assert 1 in heavy and {i for i, c in rated.items() if c >= 0.01 * total} <= set(heavy)
    assert all(rated[i] >= 0.009 * total and abs(share - rated[i] / total) < 0.001 for i, share in heavy.items())


def test_common_terms_are_paired_block_by_block(spark, sf001, monkeypatch):
    from hybridrank.operators import similarity

    p = Pipeline(spark, sf001)
    whole = rows(similarity.cosine_pairs(p.weights()))
    seeds = p.items().where("item_id % 7 = 1").select(F.col("item_id").alias("seed_id"))
    some = [r for r in whole if r[0] % 7 == 1]
    monkeypatch.setattr(similarity, "BLOCK_TITLES", 9)
    assert diff(rows(similarity.cosine_pairs(p.weights())), whole) == ""
    assert diff(rows(similarity.cosine_pairs(p.weights().drop("df"), seeds=seeds)), some) == ""


def test_factor_model_laws(spark, sf001):
    p = Pipeline(spark, sf001)
    scale = p.scale_row()
    mean = p.bias_model().mean
    for r in modeling.score_holdout_with_factors(spark, sf001).collect():
        assert scale.min_rating <= r.predicted <= scale.max_rating
        if not r.user_known and not r.item_known:
            assert r.predicted == pytest.approx(min(scale.max_rating, max(scale.min_rating, mean)))


def test_cost_curve_choice_and_labels(spark, sf001):
    items = catalog.load_items(spark, sf001).collect()
    n = len(items)
    counts = {}
    for r in items:
        for t in set(r.tags):
            counts[t] = counts.get(t, 0) + 1
    exact_one = sum(c * (1 - c / n) for c in counts.values())
    distinct = len({tuple(sorted(set(r.tags))) for r in items})

    curve = dict(rows(modeling.kmeans_cost_curve(spark, sf001), ["k", "cost"]))
    assert sorted(curve) == list(range(1, 51))
    assert curve[1] == pytest.approx(exact_one, rel=1e-9)
    for k, c in curve.items():
        assert -1e-9 <= c <= curve[1] + 1e-9
        if k >= distinct:
            assert c == pytest.approx(0.0, abs=1e-9)

    chosen = modeling.select_k(spark, sf001).collect()
    picked = [r for r in chosen if r.chosen]
    assert len(picked) == 1 and len({r.rule for r in chosen}) == 1
    cost = {r.k: r.cost for r in chosen}
    minima = [k for k in range(2, 50) if cost[k] <= cost[k - 1] and cost[k] <= cost[k + 1]]
    if minima:
        assert (picked[0].k, picked[0].rule) == (minima[0], "local_minimum")
    else:
        gap = {k: cost[1] + (cost[50] - cost[1]) * (k - 1) / 49 - cost[k] for k in range(2, 50)}
        best = max(gap.values())
        assert (picked[0].k, picked[0].rule) == (min(k for k, g in gap.items() if g == best), "chord")

    k = picked[0].k
    labels = dict(rows(modeling.cluster_items(spark, sf001), ["item_id", "cluster"]))
    assert set(labels) == {r.item_id for r in items}
    assert set(labels.values()) <= set(range(k))
    by_tags = {}
    for r in items:
        by_tags.setdefault(tuple(sorted(set(r.tags))), set()).add(labels[r.item_id])
    assert all(len(v) == 1 for v in by_tags.values())


def test_factor_model_beats_the_mean_on_held_out_ratings(spark, sf001):
    scored = modeling.score_holdout_with_factors(spark, sf001).collect()
    mean = Pipeline(spark, sf001).bias_model().mean
    assert scored

    def rmse(pred):
        return math.sqrt(sum((r.rating - pred(r)) ** 2 for r in scored) / len(scored))

    assert rmse(lambda r: r.predicted) < rmse(lambda r: mean)
