"""Families, audiences, genre suggestions, item-based ratings and variant differences against plain versions.

All rows are made up for the test.
"""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff
from hybridrank.operators import  genres, item_based, rating_model, recommend, similarity


def rows(df):
    return [tuple(r) for r in df.collect()]


def weighted(spark, texts):
    """Items, term counts and weights of {item_id: synopsis}."""
    items = spark.createDataFrame([(i, f"Title {i}", t) for i, t in texts.items()], "item_id long, title string, text string")
    counts = similarity.term_counts_from_items(items, [])
    return items, counts, similarity.tfidf_weights(counts, similarity.document_frequency(counts, len(texts)))


def vectors(weights):
    out = defaultdict(dict)
    for item, term, weight in rows(weights.select("item_id", "term", "weight")):
        out[item][term] = weight
    return out


def cosine(x, y):
    return sum(w * y.get(t, 0.0) for t, w in x.items())


def test_item_based_ratings(spark):
    rng = random.Random(7)
    data = [(i, f"m{rng.randrange(12)}", rng.randrange(9), float(rng.randint(1, 10)), "test" if i % 5 == 0 else "train") for i in range(150)]
    data.append((999, "newcomer", 3, 8.0, "test"))
    split = spark.createDataFrame(data, "review_id long, user_id string, item_id long, rating double, split string")
    model = rating_model.fit_biases(split.where("split = 'train'"), rating_model.rating_scale(split).first())
    b_u, b_i = ({r[0]: r[1] for r in rows(t)} for t in (model.users, model.items))
    rests = defaultdict(list)
    for _, u, i, r, part in data:
        if part == "train":
            rests[u, i].append(r - model.mean - b_u[u] - b_i[i])
    d = {k: round(sum(v) / len(v), 9) for k, v in rests.items()}

    def alike(i, j):
        norm = math.sqrt(sum(x * x for (_, k), x in d.items() if k == i) * sum(x * x for (_, k), x in d.items() if k == j))
        return sum(x * d[u, j] for (u, k), x in d.items() if k == i and (u, j) in d) / norm if norm else 0.0

    want = []
    for review, u, i, r, part in data:
        if part == "test":
            near = sorted((-round(alike(i, j), 9), j) for v, j in d if v == u and j != i and round(alike(i, j), 9) > 0)[:3]
            s = [alike(i, j) for _, j in near]
            value = model.mean + b_u.get(u, 0) + b_i.get(i, 0) + sum(x * d[u, j] for x, (_, j) in zip(s, near)) / (1 + sum(s))
            want.append((review, u, i, r, min(model.hi, max(model.lo, value)), len(near)))
    assert diff(rows(item_based.predict_from_items(spark, split, model, 3)), want) == ""
    assert {w[5] for w in want} >= {0, 3}


def test_genres_are_learnt_from_training_titles_only(spark, scratch):
    topics = {"Space": "rocket planet orbit star", "Music": "guitar concert singer stage", "Food": "kitchen recipe noodle chef"}
    rng = random.Random(2)
    data = []
    for i in range(60):
        tag = list(topics)[i % 3]
        data.append((i, " ".join(rng.choices(topics[tag].split(), k=5)), [tag]))
    data += [(100, "rocket orbit", []), (101, "rocket orbit", None), (102, None, []), (103, "", ["Space"])]
    items = spark.createDataFrame(data, "item_id long, text string, tags array<string>")
    counts = similarity.term_counts_from_items(items, [])
    got = genres.suggest_genres(spark, items, counts, f"{scratch}/model").collect()
    test = {r.item_id for r in got if r.part == "test"}
    assert len(test) == 12 and all(r.correct for r in got if r.part == "test" and r.rank == 1)
    untagged = {i: [(r.rank, r.tag, r.score, r.correct) for r in got if r.item_id == i] for i in (100, 101)}
    assert untagged[100] == untagged[101] and untagged[100][0][1] == "Space" and untagged[100][0][3] is None
    assert {r.item_id for r in got} == test | {100, 101}
    other = spark.createDataFrame([(i, t, ["Unseen"] if i in test else g) for i, t, g in data], items.schema)
    again = genres.suggest_genres(spark, other, counts, f"{scratch}/other").collect()
    assert {(r.item_id, r.rank, r.tag, r.score) for r in again} == {(r.item_id, r.rank, r.tag, r.score) for r in got}
    assert genres.suggest_genres(spark, items.where("item_id >= 100 and item_id < 103"), counts, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("lo, hi", [(0.0, 10.0), (5.0, 7.0)])
def test_excluded_titles_leave_the_next_best_of_the_cluster(spark, lo, hi):
    rng = random.Random(3)
    clusters = {i: str(i % 2) for i in range(120)}
    b_i = {i: round(rng.uniform(-2, 2), 1) for i in clusters}
    b_u = {f"m{u}": rng.uniform(-1, 1) for u in range(8)}
    model = rating_model.BiasModel(6.0, spark.createDataFrame(list(b_u.items()), "user_id string, b_u double"),
                                   spark.createDataFrame(list(b_i.items()), "item_id long, b_i double"), lo, hi, 0)
    excluded = {(f"m{u}", i) for u in range(1, 8) for i in rng.sample(range(120), 12 * u)}
    requests = [(u, s) for u in b_u for s in (0, 1, 2)]
    want = []
    for u, s in requests:
        mates = [i for i in clusters if clusters[i] == clusters[s] and i != s and (u, i) not in excluded]
        best = sorted((-round(min(hi, max(lo, 6.0 + b_u[u] + b_i[i])), 9), i) for i in mates)[:5]
        want += [(u, s, rank, i, -p) for rank, (p, i) in enumerate(best, 1)]
    requests, clusters, excluded = (spark.createDataFrame(sorted(r), s) for r, s in (
        (requests, "user_id string, seed_id long"), (clusters.items(), "item_id long, cluster string"), (excluded, "user_id string, item_id long")))
    got = recommend.recommend_cluster(requests, clusters, model, None, None, 5, annotated=False, exclude=excluded)
    assert diff(rows(got), want) == ""
    # Only titles that can reach a list are scored, unless the bounds of the scale make them tie.
    asked = requests.where("user_id = 'm0' and seed_id = 0").select("user_id", F.lit("0").alias("cluster"))
    assert lo > 0 or recommend._unlisted_candidates(asked, clusters, model, 6, excluded).count() < 20
