"""Shortlists in the order of their titles' biases.

With the bias model, a member's order of titles follows the titles' own biases.  Only predictions that
reach a bound of the rating scale, where titles tie, or that differ by less than the rounding, can depart from it.  So a
shortlist is put in order once for all members, and a request for which that order holds needs only its first titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrank.operators.rating_model import BiasModel, clip, raw_prediction, with_item_terms, with_user_terms
from hybridrank.operators.recommend import TIE_BAND, annotate, top_n_per_group
from hybridrank.operators.skew import salted_join


def seed_orders(shortlists: DataFrame, model: BiasModel) -> DataFrame:
    """seed_id, titles, even: each shortlist as (down, item_id), best first, where ``down`` is the negative bias.

    ``even`` tells whether rounding can neither join nor swap any two of them.
    """
    scored = with_item_terms(shortlists.select("seed_id", "item_id"), model)
    titles = F.sort_array(F.collect_list(F.struct((F.lit(0.0) - F.col("b_i")).alias("down"), F.col("item_id"))))
    rest = F.size("titles") - 1
    gaps = F.zip_with(F.slice("titles", F.lit(1), rest), F.slice("titles", F.lit(2), rest), lambda x, y: y["down"] - x["down"])
    return scored.groupBy("seed_id").agg(titles.alias("titles")).withColumn("even", F.forall(gaps, lambda g: (g == 0) | (g > TIE_BAND)))


def order_holds(model: BiasModel) -> Column:
    """Whether a member (``b_u``) orders the ``titles`` of a seed as they stand."""
    middle = F.lit(model.mean or 0.0) + F.col("b_u")
    inside = F.col("even")
    if model.hi is not None:
        inside = inside & (middle - F.element_at("titles", 1)["down"] < F.lit(model.hi - TIE_BAND))
    if model.lo is not None:
        inside = inside & (middle - F.element_at("titles", -1)["down"] > F.lit(model.lo + TIE_BAND))
    return inside


def recommend_near_liked(liked: DataFrame, shortlists: DataFrame, model: BiasModel, best_pairs: DataFrame,
                         items: DataFrame, n: int = 10) -> DataFrame:
    """For each member, the n best-predicted titles on the shortlists of the titles they liked, those titles left out.

    ``liked`` is (user_id, item_id).  A title can only reach the result if fewer than n others come before it on
    each of its lists, besides the member's own titles.  So only that many titles of a list are looked at.
    ``seeds`` counts the liked titles whose shortlist has the result.
    """
    own = liked.join(items.select("item_id"), "item_id", "left_semi").select("user_id", "item_id").distinct()
    counts = own.groupBy("user_id").agg(F.count("*").alias("own"))
    likes = with_user_terms(own.join(counts, "user_id").withColumnRenamed("item_id", "seed_id"), model)
    orders = seed_orders(shortlists, model)
    held = salted_join(likes.select("user_id", "seed_id", "own", "b_u"), orders, "seed_id", salt_by=["user_id"])
    looked_at = F.when(order_holds(model), F.least(F.col("own") + n, F.size("titles"))).otherwise(F.size("titles")).cast("int")
    some = held.select("user_id", "b_u", F.explode(F.slice("titles", F.lit(1), looked_at)).alias("t"))
    some = some.groupBy("user_id", F.col("t.item_id").alias("item_id")).agg(F.first("b_u").alias("b_u"), (F.lit(0.0) - F.first("t.down")).alias("b_i"))
    scored = some.join(own, ["user_id", "item_id"], "left_anti").withColumn("predicted", clip(raw_prediction(model), model.lo, model.hi))
    ranked = top_n_per_group(scored, ["user_id"], n).select("user_id", "rank", "item_id", "predicted")

    results = ranked.groupBy("user_id").agg(F.collect_list("item_id").alias("results"))
    listed = shortlists.groupBy("seed_id").agg(F.collect_list("item_id").alias("listed"))
    met = salted_join(own.join(results, "user_id").withColumnRenamed("item_id", "seed_id"), listed, "seed_id", salt_by=["user_id"])
    seeds = met.select("user_id", F.explode(F.array_intersect("results", "listed")).alias("item_id")).groupBy("user_id", "item_id").agg(
        F.count("*").alias("seeds"))
    full = annotate(ranked.withColumn("seed_id", F.lit(None).cast("bigint")), best_pairs, items).drop("seed_id", "liked")
    return full.join(seeds, ["user_id", "item_id"]).select("user_id", "rank", "item_id", "predicted", "seeds", "rating", "title", "tags")
