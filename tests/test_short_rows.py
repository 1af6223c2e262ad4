"""Result lists are brought together as one row per request, not one per result.  All rows are made up for the test."""

import re

from pyspark.sql import functions as F

from hybridrank.operators import recommend
from hybridrank.operators.rating_model import BiasModel


def shuffled_by(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_cluster_lists_of_members_at_the_bounds_of_the_scale(spark):
    titles = {i: (i * 37 % 23) / 4 - 2.5 for i in range(60)}
    members = {"low": -9.0, "mid": 0.1, "high": 3.5, "top": 9.0}
    model = BiasModel(6.0, spark.createDataFrame([(u, b, 1) for u, b in members.items()], "user_id string, b_u double, n_u long"),
                      spark.createDataFrame([(i, b, 1) for i, b in titles.items()], "item_id long, b_i double, n_i long"), 1.0, 10.0, 1)
    clusters = spark.createDataFrame([(i, i % 2) for i in titles], "item_id long, cluster int")
    requests = spark.createDataFrame([(u, s) for u in members for s in (0, 7, 22)], "user_id string, seed_id long")
    got = recommend.recommend_cluster(requests, clusters, model, None, None, 5, annotated=False)
    found = {}
    for r in got.orderBy("user_id", "seed_id", "rank").collect():
        found.setdefault((r["user_id"], r["seed_id"]), []).append(r["item_id"])

    def best(u: str, s: int) -> list[int]:
        mates = [i for i in titles if i % 2 == s % 2 and i != s]
        return sorted(mates, key=lambda i: (-round(min(10.0, max(1.0, 6.0 + members[u] + titles[i])), 9), i))[:5]

    assert found == {(u, s): best(u, s) for u in members for s in (0, 7, 22)}
    assert got.where(F.col("rank") == 1).count() == len(found)
