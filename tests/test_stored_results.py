"""Stored models and lists: restarts, refreshes and per-subset fits against runs from nothing."""

import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import diff
from hybridrank.operators import rating_model, seed_lists
from hybridrank.plans import  modeling, refresh
from hybridrank.plans.pipeline import Pipeline


def rows(df):
    return [tuple(r) for r in df.collect()]


def lists_of(recs):
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "item_id"))), lambda t: t["item_id"])
    return {(r.user_id, r.seed_id): list(r["items"]) for r in recs.groupBy("user_id", "seed_id").agg(ranked.alias("items")).collect()}


def test_refreshed_lists_equal_a_run_from_nothing(spark, sf001, scratch, monkeypatch):
    cutoff = datetime(2020, 4, 1, tzinfo=timezone.utc)
    old = lists_of(Pipeline(spark, sf001, fetched_before=cutoff).recs("cluster_text", annotated=False))
    new = lists_of(Pipeline(spark, sf001).recs("cluster_text", annotated=False))
    want = set()
    for request in old.keys() | new.keys():
        a, b = old.get(request, []), new.get(request, [])
        if a != b:
            want.add((*request, "added" if not a else "removed" if not b else "changed", tuple(a), tuple(b)))
    folder = f"{scratch}/lists"
    with monkeypatch.context() as m:
        published = []

        def stop_second(*args):
            published.append(args)
            if len(published) == 2:
                raise KeyboardInterrupt
            return refresh_publish(*args)

        refresh_publish = refresh.publish_file
        m.setattr(refresh, "publish_file", stop_second)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_recommendations(spark, sf001, cutoff, folder)
    stored = refresh.StoredLists(spark, folder)
    assert {(r.user_id, r.seed_id): list(r["items"]) for r in stored.lists().collect()} == old
    for _ in range(2):
        got = refresh.refresh_recommendations(spark, sf001, cutoff, folder).collect()
        assert len(got) == len(want) and {(*r[:3], tuple(r[3]), tuple(r[4])) for r in got} == want
    assert {(r.user_id, r.seed_id): list(r["items"]) for r in stored.lists().collect()} == new
    assert stored.refresh(Pipeline(spark, sf001)).count() == 0
    assert len(stored.versions()) == 2


def test_tuning_chooses_factors_where_there_are_any(spark, sf001, scratch):
    # Made-up ratings: two kinds of members with opposite taste, so the biases tell nothing.
    rng = random.Random(1)
    made = [(i, f"u{u}", t, min(10.0, max(1.0, 5.5 + (3 if (u + t) % 2 else -3) + rng.gauss(0, 0.5))))
            for i, (u, t) in enumerate((u, t) for u in range(60) for t in range(40) if rng.random() < 0.6)]
    ratings = spark.createDataFrame(made, "review_id long, user_id string, item_id long, rating double")
    test = ratings.where("review_id % 5 = 0")
    scale = ratings.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")).first()
    got = rating_model.tune_factors(spark, ratings.where("review_id % 5 > 0"), test, scale, f"{scratch}/tuned", (0.02, 0.3), rank=5).collect()
    chosen = [r for r in got if r.chosen]
    assert len(chosen) == 1 and chosen[0].model == "factors"
    assert chosen[0].rmse < 0.5 * got[0].rmse and chosen[0].test_rmse < 0.5 * got[0].test_rmse
    assert spark.read.parquet(f"{scratch}/tuned/chosen/user_factors").count() == 60

    table = modeling.tune_rating_model(spark, sf001).collect()
    assert [r.model for r in table] == ["biases"] + ["factors"] * 4
    assert table[0].test_rmse == pytest.approx(modeling.holdout_error(spark, sf001).first().rmse)
    best = min(round(r.rmse, 9) for r in table)
    assert [round(r.rmse, 9) for r in table if r.chosen] == [best]


def test_first_titles_decide_however_members_rate(spark):
    # Made-up model: members at both ends of the scale, titles with equal and nearly equal biases.
    users = spark.createDataFrame([("low", -9.0, 1), ("mid", 0.0, 1), ("high", 9.0, 1)], "user_id string, b_u double, n_u long")
    titles = [(i, [0.0, 0.5, 0.5 + 1e-10, -0.7, 2.0][i % 5], 1) for i in range(40)]
    model = rating_model.BiasModel(5.5, users, spark.createDataFrame(titles, "item_id long, b_i double, n_i long"), 1.0, 10.0, 3)
    items = spark.createDataFrame([(i, f"t{i}", []) for i in range(45)], "item_id long, title string, tags array<string>")
    short = spark.createDataFrame([(s, i) for s in range(45) for i in range(45) if i != s and (i * s) % 7 < 4], "seed_id long, item_id long")
    rng = random.Random(2)
    liked = {(u, rng.randrange(50)) for u in ("low", "mid", "high", "new") for _ in range(6)}
    table = spark.createDataFrame(sorted(liked), "user_id string, item_id long")
    pairs = table.withColumn("rating", F.lit(8.0)).withColumn("liked", F.lit(True))
    got = rows(seed_lists.recommend_near_liked(table, short, model, pairs, items, 5).select("user_id", "rank", "item_id", "seeds"))
    b_u, b_i = {"low": -9.0, "high": 9.0}, {i: b for i, b, _ in titles}
    want, listed = [], rows(short)
    for user in ("low", "mid", "high", "new"):
        own = {i for u, i in liked if u == user and i < 45}
        near = [i for s, i in listed if s in own and i not in own]
        order = sorted(set(near), key=lambda i: (-round(min(10.0, max(1.0, 5.5 + b_u.get(user, 0) + b_i.get(i, 0))), 9), i))
        want += [(user, rank, i, near.count(i)) for rank, i in enumerate(order[:5], 1)]
    assert diff(got, want) == ""
