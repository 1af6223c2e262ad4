"""A six-title example with hand-computed expected values.

All titles, texts and members are made up for the test.  The cluster labels and
the model terms are given, so every number below follows from the formulas of
the stages alone.
"""

import pytest
from pyspark.sql import functions as F

from hybridrank.functions.text import default_stop_words
from hybridrank.operators import  prepare, rating_model, recommend, similarity, tags
from hybridrank.sources.raw import ANIMES

TITLES = [
    (1, "Robot pilot, robot war.", "['Action', 'Mecha']", 0),
    (2, "School romance", "['Romance', 'School']", 1),
    (3, "The robot war", "['Action', 'Mecha']", 0),
    (4, "School romance!", "['Romance']", 1),
    (5, "A sci-fi pilot school", "['Action', 'Sci-Fi']", 0),
    (6, None, "[]", 2),
]
RATINGS = [("ann", 1, 9.0), ("ann", 2, 6.0), ("ann", 3, 7.0), ("bob", 2, 10.0), ("bob", 4, 8.0), ("bob", 5, 2.0)]
USER_TERMS = [("ann", 0.5, [1.0, 0.0]), ("bob", -1.0, [0.0, 1.0])]
ITEM_TERMS = [(1, 1.0, [2.0, -1.0]), (2, -0.5, [-1.0, 2.0]), (3, 0.5, [0.5, 0.0]), (4, 0.0, [0.0, 1.0]),
              (5, -1.0, [0.0, -5.0])]


@pytest.fixture(scope="module")
def example(spark):
    import datetime as dt

    t0 = dt.datetime(2020, 1, 5)
    raw = spark.createDataFrame(
        [(i, f"Title {i}", text, genre, None, None, None, None, None, None, None, f"/anime/{i}/x", t0)
         for i, text, genre, _ in TITLES], ANIMES)
    items = prepare.load_items(raw).cache()
    clusters = spark.createDataFrame([(i, c) for i, _, _, c in TITLES], "item_id bigint, cluster int")
    ratings = spark.createDataFrame([(k, u, i, r) for k, (u, i, r) in enumerate(RATINGS)],
                                    "review_id bigint, user_id string, item_id bigint, rating double")
    ratings = ratings.withColumn("liked", prepare.like_flag(F.col("rating")))
    best = prepare.best_rating_per_pair(ratings)
    users = spark.createDataFrame([(u, b, 3) for u, b, _ in USER_TERMS], "user_id string, b_u double, n_u bigint")
    its = spark.createDataFrame([(i, b, 1) for i, b, _ in ITEM_TERMS], "item_id bigint, b_i double, n_i bigint")
    model = rating_model.BiasModel(7.0, users, its, 2.0, 10.0, 6)
    uf = spark.createDataFrame([(u, f) for u, _, f in USER_TERMS], "user_id string, factors array<double>")
    itf = spark.createDataFrame([(i, f) for i, _, f in ITEM_TERMS], "item_id bigint, factors array<double>")
    stops = default_stop_words(spark)
    cleaned = similarity.clean_synopsis(items, stops)
    counts = similarity.term_counts(cleaned, stops)
    dfs = similarity.document_frequency(counts, 6)
    weights = similarity.tfidf_weights(counts, dfs).cache()
    requests = spark.createDataFrame([(u, s) for u in ("ann", "bob", "007") for s in range(1, 7)],
                                     "user_id string, seed_id bigint")
    return dict(items=items, clusters=clusters, best=best, model=model, uf=uf, itf=itf, cleaned=cleaned,
                dfs=dfs, weights=weights, requests=requests)


def test_cleaning(example):
    got = {r.item_id: r.cleaned for r in example["cleaned"].collect()}
    assert got == {1: "Robot pilot robot war", 2: "School romance", 3: "robot war", 4: "School romance",
                   5: "pilot school", 6: ""}


def test_tags(example):
    got = {r.item_id: r.tags for r in example["items"].collect()}
    assert got[2] == ["Romance", "School"] and got[6] == []


def test_idf_and_weights(example):
    idf = {r.term: r.idf for r in example["dfs"].collect()}
    assert idf["school"] == pytest.approx(1.559616, abs=1e-6)
    for t in ("pilot", "robot", "romance", "war"):
        assert idf[t] == pytest.approx(1.847298, abs=1e-6)
    w1 = {r.term: r.weight for r in example["weights"].where("item_id = 1").collect()}
    assert w1 == pytest.approx({"pilot": 0.408248, "robot": 0.816497, "war": 0.408248}, abs=1e-6)


def test_cosines(example):
    got = {(r.seed_id, r.item_id): r.similarity for r in similarity.cosine_pairs(example["weights"]).collect()}
    expected = {(1, 3): 0.866025, (1, 5): 0.311941, (2, 4): 1.0, (2, 5): 0.416157, (4, 5): 0.416157}
    for (a, b), v in expected.items():
        assert got[(a, b)] == pytest.approx(v, abs=1e-6)
        assert got[(b, a)] == pytest.approx(v, abs=1e-6)
    assert len(got) == 2 * len(expected)


def test_predictions(example):
    pairs = example["requests"].select("user_id", F.col("seed_id").alias("item_id"))
    got = {(r.user_id, r.item_id): r.predicted
           for r in rating_model.predict(pairs, example["model"], example["uf"], example["itf"]).collect()}
    expected = {
        "ann": [10, 6, 8.5, 7.5, 6.5, 7.5],
        "bob": [6, 7.5, 6.5, 7, 2, 6],
        "007": [8, 6.5, 7.5, 7, 6, 7],
    }
    for u, vals in expected.items():
        for i, v in enumerate(vals, start=1):
            assert got[(u, i)] == pytest.approx(v), (u, i)


def _lists(recs, user="ann"):
    out = {}
    for r in recs.where(F.col("user_id") == user).orderBy("seed_id", "rank").collect():
        out.setdefault(r.seed_id, []).append(r.item_id)
    return out


def _cluster_text(example, m=1):
    short = similarity.similar_items_in_cluster(example["clusters"], example["weights"], m)
    return recommend.recommend_from_shortlists(example["requests"], short, example["model"], example["best"],
                                               example["items"], 2, example["uf"], example["itf"])


def _text(example, m=3):
    short = similarity.similar_items(example["items"], example["weights"], m)
    return recommend.recommend_from_shortlists(example["requests"], short, example["model"], example["best"],
                                               example["items"], 2, example["uf"], example["itf"])


def _cluster(example):
    return recommend.recommend_cluster(example["requests"], example["clusters"], example["model"], example["best"],
                                       example["items"], 2)


def test_recommendation_lists(example):
    assert _lists(_cluster_text(example)) == {1: [3], 2: [4], 3: [1], 4: [2], 5: [1]}
    assert _lists(_cluster(example)) == {1: [3, 5], 2: [4], 3: [1, 5], 4: [2], 5: [1, 3]}
    assert _lists(_text(example)) == {1: [3, 5], 2: [1, 4], 3: [1, 4], 4: [1, 5], 5: [1, 4], 6: [1, 3]}
