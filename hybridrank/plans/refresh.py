"""Stored recommendation lists that are brought up to date when new fetches arrive.

A version of the lists holds one list for each seed title, which serves every member whose order of titles follows the title
biases, and a list of its own for every other request.  New fetches change all weights and biases a little,
but few lists.  Only requests whose seed's list has changed, that have a list of their own, or that are new or gone
are looked at, and those that differ are reported.

A version is published by one small file once all of it is written.  A refresh that was stopped finds the stages it
had finished, and one without new fetches changes nothing.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators import recommend, seed_lists
from hybridrank.operators.rating_model import with_user_terms
from hybridrank.operators.skew import salted_join
from hybridrank.plans.pipeline import TOP_N, Pipeline
from hybridrank.plans.store import StageFolder
from hybridrank.session import list_names, named_run_folder, publish_file

CUTOFF = datetime(2020, 4, 29, tzinfo=timezone.utc)
REQUEST = ["user_id", "seed_id"]
_PUBLISHED = "version-"


class StoredLists:
    """Versions of the cluster-and-text recommender's lists below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def versions(self) -> list[tuple[int, str]]:
        """Number and mark of every published version, oldest first."""
        names = (n[len(_PUBLISHED):].split("_") for n in list_names(self.spark, self.folder) if n.startswith(_PUBLISHED))
        return sorted((int(number), mark) for number, mark in names)

    def _stages(self, number: int, mark: str) -> StageFolder:
        return StageFolder(self.spark, f"{self.folder}/lists-{number}_{mark}")

    def refresh(self, p: Pipeline) -> DataFrame:
        """Bring the lists to the fetches of ``p`` and return what changed, as ``list_changes`` does."""
        mark, versions = fetch_mark(p), self.versions()
        if versions and versions[-1][1] == mark:
            return self.changes().limit(0)
        store = self._stages(len(versions), mark)
        build_lists(p, store)
        changes = store.stage("changes", lambda: list_changes(self._stages(*versions[-1]) if versions else None, store))
        publish_file(self.spark, f"{self.folder}/{_PUBLISHED}{len(versions)}_{mark}", mark)
        return changes

    def changes(self) -> DataFrame:
        """What the newest version changed."""
        return self._stages(*self.versions()[-1]).read("changes")

    def lists(self) -> DataFrame:
        """user_id, seed_id, items: every list of the newest version."""
        store = self._stages(*self.versions()[-1])
        return looked_up(store.read("requests"), store)


def fetch_mark(p: Pipeline) -> str:
    """A digest of which fetches the titles and ratings come from."""
    marks = [p.raw(t).agg(F.sum(F.xxhash64("uid", "crawled_at").cast("decimal(38,0)")), F.count("*")).first() for t in ("animes", "reviews")]
    return hashlib.sha256(repr([tuple(map(str, m)) for m in marks]).encode()).hexdigest()[:16]


def build_lists(p: Pipeline, store: StageFolder) -> None:
    """Write a version: ``seeds`` (seed_id, items), ``requests`` (user_id, seed_id, own) and ``own_lists`` (user_id, seed_id, items)."""
    if store.done("own_lists"):
        return
    short, model = p.neighbours("cluster"), p.bias_model()
    orders = p._stage("seed_orders", lambda: seed_lists.seed_orders(short, model))
    store.stage("seeds", lambda: orders.select("seed_id", F.transform(F.slice("titles", 1, TOP_N), lambda t: t["item_id"]).alias("items")))
    asked = salted_join(with_user_terms(p.requests(), model), orders, "seed_id", salt_by=["user_id"])
    requests = store.stage("requests", lambda: asked.select(*REQUEST, (~seed_lists.order_holds(model)).alias("own")))

    def own_lists() -> DataFrame:
        recs = recommend.recommend_from_shortlists(requests.where("own"), short, model, p.best_pairs(), p.items(), TOP_N, annotated=False)
        ranked = F.array_sort(F.collect_list(F.struct("rank", "item_id")))
        return recs.groupBy(*REQUEST).agg(F.transform(ranked, lambda t: t["item_id"]).alias("items"))

    store.stage("own_lists", own_lists)


def looked_up(requests: DataFrame, store: StageFolder) -> DataFrame:
    """The lists of ``requests`` (user_id, seed_id, own)."""
    own = store.read("own_lists").withColumnRenamed("items", "own_items")
    shared = salted_join(requests, store.read("seeds"), "seed_id", salt_by=["user_id"])
    return shared.join(own, REQUEST, "left").select(*REQUEST, F.when(F.col("own"), F.col("own_items")).otherwise(F.col("items")).alias("items"))


def list_changes(before: StageFolder | None, after: StageFolder) -> DataFrame:
    """user_id, seed_id, change, old_items, new_items of every request whose list differs between two versions."""
    new = after.read("requests")
    old = before.read("requests") if before else new.limit(0)
    both = old.select(*REQUEST, F.col("own").alias("own_before")).join(new.select(*REQUEST, F.col("own").alias("own_after")), REQUEST, "full")
    after_seeds = after.read("seeds").withColumnRenamed("items", "after")
    before_seeds = before.read("seeds") if before else after.read("seeds").limit(0)
    moved = before_seeds.join(after_seeds, "seed_id", "full").where(~F.col("items").eqNullSafe(F.col("after"))).select("seed_id", F.lit(True).alias("moved"))
    touched = salted_join(both, moved, "seed_id", "left", salt_by=["user_id"]).where("moved or own_before is null or own_after is null or own_before or own_after")

    def items(store: StageFolder | None, own: str, name: str) -> DataFrame:
        asked = touched.where(F.col(own).isNotNull()).select(*REQUEST, F.col(own).alias("own"))
        return (looked_up(asked, store) if store else looked_up(asked, after).limit(0)).withColumnRenamed("items", name)

    none = F.array().cast("array<bigint>")
    pairs = items(before, "own_before", "old_items").join(items(after, "own_after", "new_items"), REQUEST, "full")
    pairs = pairs.select(*REQUEST, F.coalesce("old_items", none).alias("old_items"), F.coalesce("new_items", none).alias("new_items"))
    change = F.when(F.size("old_items") == 0, "added").when(F.size("new_items") == 0, "removed").otherwise("changed")
    return pairs.where("old_items != new_items").select(*REQUEST, change.alias("change"), "old_items", "new_items")


def refresh_recommendations(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, folder: str | None = None) -> DataFrame:
    """Every list that the fetches from ``cutoff`` on have changed, after bringing the stored lists up to date."""
    lists = StoredLists(spark, folder or named_run_folder(spark, "stored_lists"))
    if not lists.versions():
        lists.refresh(Pipeline(spark, data_dir, fetched_before=cutoff))
    if len(lists.versions()) == 1:
        lists.refresh(Pipeline(spark, data_dir))
    return lists.changes() if len(lists.versions()) > 1 else lists.changes().limit(0)
