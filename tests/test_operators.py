"""Edge cases of single operators, on small rows built here (all made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.functions.lists import clean_list_literal
from hybridrank.operators import prepare, recommend, sampling
from hybridrank.sources.files import csv_scan, csv_sink, folder_scan, per_user_sink


def test_like_flag(spark):
    df = spark.createDataFrame([(6.0,), (7.0,), (None,), (float("nan"),)], "r double")
    got = [r[0] for r in df.select(prepare.like_flag(prepare.nan_to_null(F.col("r")))).collect()]
    assert got == [False, True, False, False]


def test_clean_list_literal(spark):
    df = spark.createDataFrame([("['Kids', 'Slice of Life']",), ("[]",), (None,)], "g string")
    assert [r[0] for r in df.select(clean_list_literal(F.col("g"))).collect()] == ["Kids, Slice of Life", "", None]


def test_sample_and_split_sizes(spark):
    df = spark.range(11).select(F.col("id").alias("k"))
    for parts in (1, 3, 7):
        d = df.repartition(parts)
        assert sampling.sample_fraction(d, "k", 0.2, 1).count() == 2
        split = sampling.train_test_split(d, "k", 0.2, 42)
        assert split.where("split = 'test'").count() == 3
        assert split.where("split = 'train'").count() == 8
    a = sorted(r.k for r in sampling.sample_fraction(df.repartition(1), "k", 0.2, 1).collect())
    b = sorted(r.k for r in sampling.sample_fraction(df.repartition(5), "k", 0.2, 1).collect())
    assert a == b


def test_sample_matches_hash_order(spark):
    df = spark.range(1000).select(F.col("id").alias("k"))
    import hashlib

    want = sorted(range(1000), key=lambda k: hashlib.md5(f"{k}:1".encode()).hexdigest())[:200]
    got = sorted(r.k for r in sampling.sample_fraction(df, "k", 0.2, 1).collect())
    assert got == sorted(want)


def test_known_rating_takes_the_largest(spark):
    ratings = spark.createDataFrame([(1, "u", 5, 4.0), (2, "u", 5, 9.0)], "review_id long, user_id string, item_id long, rating double")
    best = prepare.best_rating_per_pair(ratings)
    recs = spark.createDataFrame([("u", 1, 1, 5, 8.0)], "user_id string, seed_id long, rank int, item_id long, predicted double")
    rows = recommend.attach_known_ratings(recs, best).collect()
    assert len(rows) == 1 and rows[0].rating == 9.0 and rows[0].liked


def test_dedup_keeps_latest(spark):
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(1, "a", t), (1, "b", t + dt.timedelta(days=1)), (1, "b", t + dt.timedelta(days=1)),
                                (2, "c", t)], "k long, v string, ts timestamp")
    got = {r.k: r.v for r in prepare.dedup_keep_last(df, "k", ["ts"]).collect()}
    assert got == {1: "b", 2: "c"}


def test_csv_round_trip(spark, scratch):
    # Awkward text made up for the test: commas, quotes, line breaks, tabs, outer spaces, Unicode, empty and null.
    rows = [(1, "a, b", ' he said "hi" ', ["Action", "Slice of Life"]),
            (2, "line\nbreak\ttab", "", []),
            (3, None, "日本語 ✨ café", ["Sci-Fi"])]
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame(rows, schema)
    csv_sink(df, f"{scratch}/items")
    back = sorted(csv_scan(spark, f"{scratch}/items", schema).collect(), key=lambda r: r.item_id)
    assert [tuple(r) for r in back] == [tuple(r) for r in rows]


def test_folder_scan_ignores_other_files(spark, scratch):
    schema = T.StructType([T.StructField("a", T.LongType())])
    csv_sink(spark.createDataFrame([(1,), (2,)], schema), f"{scratch}/out")
    with open(f"{scratch}/out/notes.txt", "w") as fh:
        fh.write("not a result\n")
    assert sorted(r.a for r in folder_scan(spark, f"{scratch}/out", schema).collect()) == [1, 2]


def test_per_user_sink_keeps_text_ids(spark, scratch):
    df = spark.createDataFrame([("007", 1), ("7", 2)], "user_id string, item_id long")
    per_user_sink(df, f"{scratch}/users", 4)
    back = spark.read.schema("user_id string, item_id long").parquet(f"{scratch}/users")
    assert sorted(r.user_id for r in back.collect()) == ["007", "7"]


def test_user_favorites_parsing(spark):
    users = spark.createDataFrame([("007", [" 12", "x", "5", "5"]), ("b", [])], "user_id string, favorites array<string>")
    items = spark.createDataFrame([(12, "t", None, [])], "item_id long, title string, text string, tags array<string>")
    got = sorted((r.user_id, r.position, r.item_id, r.known) for r in prepare.user_favorites(users, items).collect())
    assert got == [("007", 1, 12, True), ("007", 2, None, False), ("007", 3, 5, False), ("007", 4, 5, False)]
