"""Item-based rating prediction: from the member's own ratings of titles that members rate alike.

A deviation is how far a member's rating of a title lies from what the biases expect.  Two titles are alike
if the same members deviate on them in the same direction.  That is the cosine of the titles' deviations, so the
sparse join of the text similarity serves here too, with members in the place of terms: a member with very
many ratings is cut into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrank.operators.groups import stored
from hybridrank.operators.rating_model import BiasModel, clip, raw_prediction, with_item_terms, with_user_terms
from hybridrank.operators.similarity import ROUND, cosine_pairs
from hybridrank.operators.skew import salted_join

NEIGHBOURS = 40


def deviations(train: DataFrame, model: BiasModel) -> DataFrame:
    """user_id, item_id, deviation: the mean of rating minus expectation over the pair's ratings."""
    known = with_item_terms(with_user_terms(train, model), model)
    rest = F.col("rating") - raw_prediction(model)
    return known.groupBy("user_id", "item_id").agg(F.round(F.avg(rest), ROUND).alias("deviation"))


def item_likeness(deviated: DataFrame) -> DataFrame:
    """seed_id, item_id, similarity for titles that share a member; titles without any deviation have none."""
    norms = deviated.groupBy("item_id").agg(F.sqrt(F.sum(F.col("deviation") * F.col("deviation"))).alias("norm")).where("norm > 0")
    unit = salted_join(deviated.where("deviation != 0"), norms, "item_id", salt_by=["user_id"])
    return cosine_pairs(unit.select("item_id", F.col("user_id").alias("term"), (F.col("deviation") / F.col("norm")).alias("weight")))


def predict_from_items(spark: SparkSession, split: DataFrame, model: BiasModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """review_id, user_id, item_id, rating, predicted, neighbours for every test row of ``split``.

    The neighbours are the ``neighbours`` most alike of the titles that the member rated in training.  Only
    titles with a positive likeness count; without any, the prediction is that of the biases.
    """
    test = split.where("split = 'test'").select("review_id", "user_id", "item_id", "rating")
    deviated = stored(spark, deviations(split.where("split = 'train'"), model), "deviations")
    alike = item_likeness(deviated).where(F.round("similarity", ROUND) > 0)
    own = deviated.select("user_id", F.col("item_id").alias("other"), "deviation")
    met = salted_join(own, test.select("review_id", "user_id", "item_id"), "user_id", salt_by=["other"])
    met = met.join(alike.select("item_id", F.col("seed_id").alias("other"), "similarity"), ["item_id", "other"])
    nearest = Window.partitionBy("review_id").orderBy(F.round("similarity", ROUND).desc(), F.col("other"))
    s = F.col("similarity")
    shift = met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).groupBy("review_id").agg(
        (F.sum(s * F.col("deviation")) / (F.sum(s) + 1)).alias("shift"), F.count("*").cast("int").alias("neighbours"))
    scored = with_item_terms(with_user_terms(test, model), model).join(shift, "review_id", "left")
    predicted = clip(raw_prediction(model) + F.coalesce("shift", F.lit(0.0)), model.lo, model.hi)
    return scored.select("review_id", "user_id", "item_id", "rating", predicted.alias("predicted"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
