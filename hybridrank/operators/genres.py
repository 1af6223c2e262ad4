"""Genre suggestions learnt from synopses, for titles that have no tags.

Each tagged training title is an example of every one of its tags.  MLlib's naive Bayes gives the share of each
tag given the terms of a synopsis.  Terms are hashed to a fixed number of features, so the model's size depends on the
genre list and not on the catalogue.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators.groups import stored
from hybridrank.operators.sampling import train_test_split
from hybridrank.operators.tags import tag_vocabulary, vocabulary_list

FEATURES = 1 << 16
SUGGESTIONS = 3


def title_features(counts: DataFrame) -> DataFrame:
    """item_id, features from term counts (item_id, term, count)."""
    words = F.flatten(F.array_sort(F.collect_list(F.array_repeat("term", F.col("count").cast("int")))))
    tf = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features")
    return tf.transform(counts.groupBy("item_id").agg(words.alias("words"))).select("item_id", "features")


def suggest_genres(spark: SparkSession, items: DataFrame, counts: DataFrame, model_path: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """item_id, rank, part, tag, score, correct: the likeliest tags of each held-out ('test') and each untagged title.

    The model is written to ``model_path``.  ``correct`` is null for untagged titles.  Titles without terms give no
    rows, and neither does any title if there is no tagged one to learn from.
    """
    known = items.join(title_features(counts), "item_id").select("item_id", F.array_distinct(F.coalesce("tags", F.array().cast("array<string>"))).alias("tags"), "features")
    known = stored(spark, known, "title-features")
    parts = train_test_split(known.where(F.size("tags") > 0), "item_id", test, seed).withColumnRenamed("split", "part")
    train = parts.where("part = 'train'")
    tags = vocabulary_list(tag_vocabulary(train))
    asked = parts.where("part = 'test'").unionByName(known.where(F.size("tags") == 0).withColumn("part", F.lit("untagged")))
    columns = ("item_id", "rank", "part", "tag", "score", "correct")
    if not tags:
        nothing = asked.where("false").select("*", F.lit(0).alias("rank"), F.lit("").alias("tag"), F.lit(0.0).alias("score"), F.lit(None).cast("boolean").alias("correct"))
        return nothing.select(*columns)
    names = F.array(*map(F.lit, tags))
    examples = train.select("features", F.explode("tags").alias("tag")).select("features", (F.array_position(names, F.col("tag")) - 1).cast("double").alias("label"))
    NaiveBayes(smoothing=0.1).fit(examples).write().save(model_path)
    judged = NaiveBayesModel.load(model_path).transform(asked)
    ranked = F.array_sort(F.transform(vector_to_array("probability"), lambda p, i: F.struct((F.lit(0.0) - p).alias("down"), F.get(names, i).alias("tag"))))
    best = judged.select("item_id", "part", "tags", F.posexplode(F.slice(ranked, 1, SUGGESTIONS)).alias("place", "best"))
    correct = F.when(F.col("part") == "test", F.array_contains("tags", F.col("best.tag")))
    return best.select("item_id", (F.col("place") + 1).alias("rank"), "part", "best.tag", (F.lit(0.0) - F.col("best.down")).alias("score"), correct.alias("correct")).select(*columns)
