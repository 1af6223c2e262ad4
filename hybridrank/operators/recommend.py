"""Top-N recommenders: candidates from clusters and/or text shortlists, ordered by predicted rating.

Requests are a table of (user_id, seed_id).  The stages form a cascade:
similarity (or cluster membership) decides which titles are candidates, the
predicted rating alone decides their order.  Ties are broken by the prediction
rounded to 9 decimals, descending, then by item_id ascending.

Per-request work is bounded: shortlists hold at most ``m`` titles, and the
cluster variant ranks a per-cluster list of the best titles by item bias (see ``ClusterHeads``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hybridrank.operators.groups import sized
from hybridrank.operators.rating_model import BiasModel, clip, dot, raw_prediction, with_item_terms, with_user_terms
from hybridrank.operators.skew import salted_join

ROUND = 9
DEFAULT_N = 10
# Width of the band around a cut-off bias in which rounding could tie two predictions.
TIE_BAND = 1e-8
# Titles whose names and tags may be sent to every executor.
SENT_TITLES = 500_000


def _order(score: str = "predicted") -> list:
    return [F.round(F.col(score), ROUND).desc(), F.col("item_id").asc()]


def top_n_per_group(df: DataFrame, group: list[str], n: int, score: str = "predicted") -> DataFrame:
    """The n best rows per group by (rounded score desc, item_id asc), with ``rank``."""
    w = Window.partitionBy(*group).orderBy(*_order(score))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def attach_known_ratings(recs: DataFrame, best_pairs: DataFrame) -> DataFrame:
    """rating and liked of the member for each result (null and false when unrated)."""
    known = best_pairs.select("user_id", "item_id", "rating", "liked")
    return recs.join(known, ["user_id", "item_id"], "left").withColumn("liked", F.coalesce("liked", F.lit(False)))


def attach_item_metadata(recs: DataFrame, items: DataFrame) -> DataFrame:
    """title and tags of each result; results are many more than titles, so they stay where they are if titles are few enough."""
    return recs.join(sized(items.select("item_id", "title", "tags"), SENT_TITLES), "item_id", "left")


RESULT_COLUMNS = ["user_id", "seed_id", "rank", "item_id", "predicted", "rating", "liked", "title", "tags"]


def annotate(ranked: DataFrame, best_pairs: DataFrame, items: DataFrame) -> DataFrame:
    return attach_item_metadata(attach_known_ratings(ranked, best_pairs), items).select(*RESULT_COLUMNS)


def _scored_shortlists(requests: DataFrame, shortlists: DataFrame, model: BiasModel,
                       user_factors: DataFrame | None, item_factors: DataFrame | None) -> DataFrame:
    """Join requests to shortlists with the model terms attached on the small sides first."""
    with_f = user_factors is not None and item_factors is not None
    req = with_user_terms(requests.select("user_id", "seed_id").distinct(), model, user_factors)
    short = with_item_terms(shortlists.select("seed_id", "item_id"), model, item_factors)
    cands = salted_join(req, short, "seed_id", salt_by=["user_id"])
    return cands.withColumn("predicted", clip(raw_prediction(model, with_f), model.lo, model.hi))


def _ranked_in_place(requests: DataFrame, shortlists: DataFrame, model: BiasModel, n: int, exclude: DataFrame | None) -> DataFrame:
    """The n best-predicted titles of each request by the bias model.

    A shortlist is short, so it stays one array that each request sorts for itself: only results become rows.
    """
    req = with_user_terms(requests.select("user_id", "seed_id").distinct(), model).select("user_id", "seed_id", "b_u")
    if exclude is not None:
        own = exclude.groupBy("user_id").agg(F.collect_set("item_id").alias("own"))
        req = req.join(own, "user_id", "left")
    short = with_item_terms(shortlists.select("seed_id", "item_id").where("item_id != seed_id"), model)
    short = short.groupBy("seed_id").agg(F.collect_list(F.struct("item_id", "b_i")).alias("titles"))
    titles = F.col("titles")
    if exclude is not None:
        titles = F.filter(titles, lambda t: ~F.coalesce(F.array_contains("own", t["item_id"]), F.lit(False)))
    return _best_of(salted_join(req, short, "seed_id", salt_by=["user_id"]), titles, model, n)


def _best_of(requests: DataFrame, titles: Column, model: BiasModel, n: int) -> DataFrame:
    """The n best-predicted of the ``titles`` (item_id, b_i) that each request (user_id, seed_id, b_u) carries."""
    middle = F.lit(model.mean if model.mean is not None else 0.0) + F.col("b_u")

    def scored(t: Column) -> Column:
        predicted = clip(middle + t["b_i"], model.lo, model.hi)
        return F.struct((F.lit(0.0) - F.round(predicted, ROUND)).alias("order"), t["item_id"].alias("item_id"), predicted.alias("predicted"))

    best = F.slice(F.array_sort(F.transform(titles, scored)), 1, n)
    found = requests.select("user_id", "seed_id", F.posexplode(best).alias("place", "t"))
    return found.select("user_id", "seed_id", (F.col("place") + 1).alias("rank"), "t.item_id", "t.predicted")


def recommend_from_shortlists(requests: DataFrame, shortlists: DataFrame, model: BiasModel, best_pairs: DataFrame,
                              items: DataFrame, n: int = DEFAULT_N, user_factors: DataFrame | None = None,
                              item_factors: DataFrame | None = None, annotated: bool = True,
                              exclude: DataFrame | None = None) -> DataFrame:
    """Top n of each request's shortlist by predicted rating.

    ``exclude`` (user_id, item_id) removes titles from the lists before ranking.
    """
    if user_factors is None or item_factors is None:
        ranked = _ranked_in_place(requests, shortlists, model, n, exclude)
        return annotate(ranked, best_pairs, items) if annotated else ranked
    scored = _scored_shortlists(requests, shortlists, model, user_factors, item_factors)
    scored = scored.where(F.col("item_id") != F.col("seed_id"))
    if exclude is not None:
        scored = scored.join(exclude.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    ranked = top_n_per_group(scored.select("user_id", "seed_id", "item_id", "predicted"), ["user_id", "seed_id"], n)
    if not annotated:
        return ranked.select("user_id", "seed_id", "rank", "item_id", "predicted")
    return annotate(ranked, best_pairs, items)


def _unlisted_candidates(requests: DataFrame, clusters: DataFrame, model: BiasModel, keep: int, exclude: DataFrame) -> DataFrame:
    """``cluster_candidates`` without the titles in ``exclude`` (user_id, item_id).

    A member with so many excluded titles needs at most as many more of a cluster.  Members are dealt to steps, each
    twice as long as the one before, so nobody's list is more than twice as long as needed.
    """
    excluded = exclude.select("user_id", "item_id").distinct()
    step = F.ceil(F.log2(F.col("own") + keep)).cast("int")
    steps = excluded.groupBy("user_id").agg(F.count("*").alias("own")).select("user_id", step.alias("step"))
    least = (keep - 1).bit_length()
    asked = requests.select("user_id", "cluster").distinct().join(steps, "user_id", "left").withColumn("step", F.coalesce("step", F.lit(least)))
    longest = asked.agg(F.max("step")).first()[0] or least
    lists = [cluster_candidates(asked.where(F.col("step") == s), clusters, model, 1 << s) for s in range(least, longest + 1)]
    return reduce(DataFrame.unionByName, lists).join(excluded, ["user_id", "item_id"], "left_anti")


@dataclass
class ClusterHeads:
    """What members can get from a cluster, with the titles of each cluster that suffice for most of them.

    With the bias model, the order of a cluster's titles for one member follows
    b_i, except where predictions clip at the scale bounds (clipped titles tie
    and go by id).  So each cluster keeps only its best ``keep`` titles by
    (b_i desc, item_id asc), plus any title within rounding distance of the
    cut-off.  A request for which clipping reaches the cut-off uses
    all of the cluster's titles instead; that is exact and rare.
    """

    heads: DataFrame  # cluster, item_id, b_i
    titles: DataFrame  # the same for all titles
    few: DataFrame  # requests with b_u for which the heads suffice
    all: DataFrame  # the other requests


def cluster_heads(requests: DataFrame, clusters: DataFrame, model: BiasModel, keep: int) -> ClusterHeads:
    """``requests`` (user_id, cluster and any other columns) parted by whether the best ``keep`` titles can be told from the heads."""
    item_b = with_item_terms(clusters.select("item_id", "cluster"), model).select("cluster", "item_id", "b_i")
    w = Window.partitionBy("cluster").orderBy(F.col("b_i").desc(), F.col("item_id").asc())
    ranked = item_b.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= keep + 1)
    # One row per cluster: the keep-th and (keep+1)-th best item bias.  Bounded by the cluster count.
    cut = ranked.groupBy("cluster").agg(
        F.min(F.when(F.col("__r") <= keep, F.col("b_i"))).alias("b_keep"),
        F.max(F.when(F.col("__r") == keep + 1, F.col("b_i"))).alias("b_next"),
    )
    head = item_b.join(F.broadcast(cut), "cluster").where(F.col("b_i") >= F.col("b_keep") - F.lit(TIE_BAND))

    uc = with_user_terms(requests, model)
    mean = F.lit(model.mean if model.mean is not None else 0.0)
    hi = F.lit(float(model.hi)) if model.hi is not None else None
    lo = F.lit(float(model.lo)) if model.lo is not None else None
    uc = uc.join(F.broadcast(cut), "cluster")
    clipped_top = (mean + F.col("b_u") + F.col("b_next") >= hi - F.lit(TIE_BAND)) if hi is not None else F.lit(False)
    clipped_low = (mean + F.col("b_u") + F.col("b_keep") <= lo + F.lit(TIE_BAND)) if lo is not None else F.lit(False)
    full = F.coalesce(clipped_top, F.lit(False)) | F.coalesce(clipped_low, F.lit(False))
    columns = [*requests.columns, "b_u"]
    return ClusterHeads(head.select("cluster", "item_id", "b_i"), item_b, uc.where(~full).select(*columns), uc.where(full).select(*columns))


def _scored_titles(requests: DataFrame, titles: DataFrame, model: BiasModel) -> DataFrame:
    joined = salted_join(requests.select("user_id", "cluster", "b_u"), titles, "cluster", salt_by=["user_id"])
    return joined.select("user_id", "cluster", "item_id", clip(raw_prediction(model), model.lo, model.hi).alias("predicted"))


def cluster_candidates(requests: DataFrame, clusters: DataFrame, model: BiasModel, keep: int) -> DataFrame:
    """(user_id, cluster, item_id, predicted) holding every title that can reach a member's top ``keep``."""
    h = cluster_heads(requests.select("user_id", "cluster").distinct(), clusters, model, keep)
    return _scored_titles(h.few, h.heads, model).unionByName(_scored_titles(h.all, h.titles, model))


def _best_per_seed(requests: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """The n best of each request's ``candidates`` (user_id, cluster, item_id, predicted), its seed left out."""
    per_uc = top_n_per_group(candidates, ["user_id", "cluster"], n + 1).select("user_id", "cluster", "item_id", "predicted")
    joined = salted_join(requests, per_uc, ["user_id", "cluster"], salt_by=["seed_id"]).where(F.col("item_id") != F.col("seed_id"))
    ranked = top_n_per_group(joined.select("user_id", "seed_id", "item_id", "predicted"), ["user_id", "seed_id"], n)
    return ranked.select("user_id", "seed_id", "rank", "item_id", "predicted")


def recommend_cluster(requests: DataFrame, clusters: DataFrame, model: BiasModel, best_pairs: DataFrame,
                      items: DataFrame, n: int = DEFAULT_N, annotated: bool = True,
                      exclude: DataFrame | None = None) -> DataFrame:
    """Top n cluster mates of the seed per request, with no similarity cut.

    The few titles of a cluster that can be among the best are one array, which each request puts in order for
    itself, so only results become rows.  Where all titles of a cluster are needed, each
    (member, cluster) is ranked once keeping n + 1 titles; each request then
    drops its seed and keeps n.  With ``exclude`` (user_id, item_id), those
    titles are removed first.
    """
    req = requests.select("user_id", "seed_id").distinct().join(
        clusters.select(F.col("item_id").alias("seed_id"), "cluster"), "seed_id"
    )
    if exclude is None:
        h = cluster_heads(req, clusters, model, n + 1)
        heads = h.heads.groupBy("cluster").agg(F.collect_list(F.struct("item_id", "b_i")).alias("titles"))
        others = F.filter("titles", lambda t: t["item_id"] != F.col("seed_id"))
        ranked = _best_of(salted_join(h.few, heads, "cluster", salt_by=["user_id", "seed_id"]), others, model, n)
        rest = h.all.select("user_id", "cluster", "b_u").distinct()
        ranked = ranked.unionByName(_best_per_seed(h.all.drop("b_u"), _scored_titles(rest, h.titles, model), n))
    else:
        ranked = _best_per_seed(req, _unlisted_candidates(req, clusters, model, n + 1, exclude), n)
    return annotate(ranked, best_pairs, items) if annotated else ranked
