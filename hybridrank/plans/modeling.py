"""Jobs that fit the stages: genre clusters, samples and splits, the rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators import clustering, genres, item_based, rating_model, sampling
from hybridrank.plans.pipeline import Pipeline
from hybridrank.session import new_run_folder
from hybridrank.sources.files import materialize

KS = range(1, 51)


def kmeans_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the genre vectors for k = 1 to 50."""
    p = Pipeline(spark, data_dir)
    return clustering.kmeans_cost_curve(spark, p.tag_matrix(), p.vocabulary(), KS)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost curve with the chosen number of clusters and the rule that chose it."""
    return clustering.select_k(kmeans_cost_curve(spark, data_dir))


def fit_clusters(p: Pipeline, k: int | None = None) -> tuple[DataFrame, float, int]:
    """Cluster table, its cost and k: k from the curve's rule unless given."""
    matrix = p.tag_matrix()
    if k is None:
        rows, parts = clustering.cost_curve_partitions(p.spark, matrix, p.vocabulary(), KS)
        k, _ = clustering.chosen_k(rows)
        cost = dict(rows)[k]
        labelled = parts[k]
        clusters = materialize(p.spark, clustering.label_items(matrix, labelled), p.path("clusters"))
        return clusters, cost, k
    n = p.n_items()
    clusters, cost = clustering.kmeans_assign(p.spark, matrix, k, 42, clustering.single_cluster_cost(p.vocabulary(), n))
    return materialize(p.spark, clusters, p.path("clusters")), cost, k


def cluster_items(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """K-means genre cluster of every title (k chosen from the cost curve unless given)."""
    p = Pipeline(spark, data_dir)
    clusters, cost, k = fit_clusters(p, k)
    spark.createDataFrame([(k, float(cost))], "k int, cost double").write.mode("overwrite").parquet(p.path("clusters_cost"))
    return clusters


def rating_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest observed rating, which bound every prediction."""
    return Pipeline(spark, data_dir).scale()


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of usable ratings; the test part rounds up."""
    return Pipeline(spark, data_dir).split()


def prepare_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose title and member are both in the seeded 20% samples."""
    return Pipeline(spark, data_dir).sampled().ratings()


def random_request(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One seeded random member and seed title."""
    p = Pipeline(spark, data_dir)
    user = sampling.smallest_hash_key(p.users(), "user_id", seed).first()
    item = sampling.smallest_hash_key(p.items(), "item_id", seed).first()
    return spark.createDataFrame([(user[0] if user else None, item[0] if item else None)], "user_id string, seed_id bigint")


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and damped per-title and per-member offsets fitted on training ratings."""
    return Pipeline(spark, data_dir).bias_model().terms()


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The biased factor model: bias terms with 100 factors per member and title."""
    p = Pipeline(spark, data_dir)
    model = p.bias_model()
    uf, itf = p.factors()
    terms = model.terms()
    u = terms.where(F.col("term") == "user").join(uf, "user_id", "left")
    i = terms.where(F.col("term") == "item").join(itf, "item_id", "left")
    g = terms.where(F.col("term") == "mean").withColumn("factors", F.lit(None).cast("array<double>"))
    cols = ["term", "user_id", "item_id", "bias", "ratings", "factors"]
    return g.select(*cols).unionByName(u.select(*cols)).unionByName(i.select(*cols))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-model prediction for each member's favourite titles."""
    p = Pipeline(spark, data_dir)
    pairs = p.favorites().where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    return rating_model.predict(pairs, p.bias_model()).select("user_id", "item_id", "predicted", "user_known", "item_known")


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and bias-model predicted rating of every held-out rating."""
    p = Pipeline(spark, data_dir)
    return rating_model.score_holdout(p.split(), p.bias_model())


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the bias model on held-out ratings, beside the mean-only RMSE."""
    p = Pipeline(spark, data_dir)
    model = p.bias_model()
    return rating_model.holdout_error(rating_model.score_holdout(p.split(), model), model.mean)


def score_holdout_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings scored by the full factor model; the RMSE is stored beside the rows."""
    p = Pipeline(spark, data_dir)
    model = p.bias_model()
    uf, itf = p.factors()
    test = p.split().where(F.col("split") == "test").select("review_id", "user_id", "item_id", "rating")
    scored = materialize(spark, rating_model.predict(test, model, uf, itf).select(
        "review_id", "rating", "predicted", "user_known", "item_known"), new_run_folder(spark, "holdout_factors"))
    scored.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))).alias("rmse"), F.count("*").alias("rows")) \
        .write.mode("overwrite").parquet(p.path("holdout_factors_rmse"))
    return scored


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation error of the biases and of factors at several regularisations, and the test error of the best."""
    p = Pipeline(spark, data_dir)
    return rating_model.tune_factors(spark, p.train(), p.split().where("split = 'test'"), p.scale_row(), p.path("tuning"))


def item_based_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted from the member's own ratings of titles that members rate alike."""
    p = Pipeline(spark, data_dir)
    return item_based.predict_from_items(spark, p.split(), p.bias_model())


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres suggested from the synopsis for held-out and untagged titles; the trained model is stored."""
    p = Pipeline(spark, data_dir)
    return genres.suggest_genres(spark, p.items(), p.term_counts(), p.path("genre_model"))
