"""Rating model: scale, damped biases, factors fitted with ALS, predictions.

predicted(u, i) = clip(mean + b_u + b_i + dot(p_u, q_i), min_rating, max_rating)

The biases are fitted by aggregation: b_i = sum(r - mean) / (n_i + 10), then
b_u = sum(r - mean - b_i) / (n_u + 10).  The factors are fitted by MLlib's ALS
on the residuals of the bias model.  A member or title with no training row
contributes neither bias nor factors, so every pair gets a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators.sampling import train_test_split
from hybridrank.sources.files import materialize

DAMPING = 10.0
FACTORS = 100
EPOCHS = 20
REG = 0.02


def rating_scale(ratings: DataFrame) -> DataFrame:
    """min_rating, max_rating, rated over every non-null rating."""
    return ratings.agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.count("rating").alias("rated"),
    )


@dataclass
class BiasModel:
    mean: float | None
    users: DataFrame  # user_id, b_u, n_u
    items: DataFrame  # item_id, b_i, n_i
    lo: float | None
    hi: float | None
    train_rows: int

    def terms(self) -> DataFrame:
        """term, user_id, item_id, bias, ratings: the stored form of the model."""
        spark = self.users.sparkSession
        g = spark.createDataFrame(
            [("mean", None, None, self.mean, self.train_rows)],
            "term string, user_id string, item_id bigint, bias double, ratings bigint",
        )
        u = self.users.select(F.lit("user").alias("term"), "user_id", F.lit(None).cast("bigint").alias("item_id"),
                              F.col("b_u").alias("bias"), F.col("n_u").alias("ratings"))
        i = self.items.select(F.lit("item").alias("term"), F.lit(None).cast("string").alias("user_id"), "item_id",
                              F.col("b_i").alias("bias"), F.col("n_i").alias("ratings"))
        return g.unionByName(u).unionByName(i)


def fit_biases(train: DataFrame, scale_row, damping: float = DAMPING) -> BiasModel:
    """Bias model from training rows (user_id, item_id, rating); repeated pairs count separately."""
    stats = train.agg(F.avg("rating").alias("mean"), F.count("*").alias("n")).first()
    mean = stats["mean"]
    n = int(stats["n"])
    m = F.lit(mean if mean is not None else 0.0)
    items = train.groupBy("item_id").agg(
        (F.sum(F.col("rating") - m) / (F.count("*") + F.lit(damping))).alias("b_i"), F.count("*").alias("n_i")
    )
    users = (
        train.join(items.select("item_id", "b_i"), "item_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - m - F.col("b_i")) / (F.count("*") + F.lit(damping))).alias("b_u"),
             F.count("*").alias("n_u"))
    )
    lo = scale_row["min_rating"] if scale_row is not None else None
    hi = scale_row["max_rating"] if scale_row is not None else None
    return BiasModel(mean, users, items, lo, hi, n)


def clip(raw: Column, lo: float | None, hi: float | None) -> Column:
    out = raw
    if hi is not None:
        out = F.least(F.lit(float(hi)), out)
    if lo is not None:
        out = F.greatest(F.lit(float(lo)), out)
    return out


def dot(p: Column, q: Column) -> Column:
    return F.aggregate(F.zip_with(p, q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def with_user_terms(df: DataFrame, model: BiasModel, factors: DataFrame | None = None) -> DataFrame:
    """Attach b_u (0 when unknown), user_known and, optionally, p_u."""
    u = model.users.select("user_id", "b_u", F.lit(True).alias("user_known"))
    out = df.join(u, "user_id", "left")
    if factors is not None:
        out = out.join(factors.select("user_id", F.col("factors").alias("p_u")), "user_id", "left")
    return out.withColumn("b_u", F.coalesce("b_u", F.lit(0.0))).withColumn(
        "user_known", F.coalesce("user_known", F.lit(False))
    )


def with_item_terms(df: DataFrame, model: BiasModel, factors: DataFrame | None = None) -> DataFrame:
    """Attach b_i (0 when unknown), item_known and, optionally, q_i."""
    i = model.items.select("item_id", "b_i", F.lit(True).alias("item_known"))
    out = df.join(i, "item_id", "left")
    if factors is not None:
        out = out.join(factors.select("item_id", F.col("factors").alias("q_i")), "item_id", "left")
    return out.withColumn("b_i", F.coalesce("b_i", F.lit(0.0))).withColumn(
        "item_known", F.coalesce("item_known", F.lit(False))
    )


def raw_prediction(model: BiasModel, with_factors: bool = False) -> Column:
    raw = F.lit(model.mean if model.mean is not None else 0.0) + F.col("b_u") + F.col("b_i")
    if with_factors:
        raw = raw + F.coalesce(dot(F.col("p_u"), F.col("q_i")), F.lit(0.0))
    return raw


def prediction(model: BiasModel, with_factors: bool = False) -> Column:
    return clip(raw_prediction(model, with_factors), model.lo, model.hi)


def predict(pairs: DataFrame, model: BiasModel, user_factors: DataFrame | None = None,
            item_factors: DataFrame | None = None) -> DataFrame:
    """pairs plus predicted, user_known, item_known."""
    with_f = user_factors is not None and item_factors is not None
    scored = with_item_terms(with_user_terms(pairs, model, user_factors), model, item_factors)
    scored = scored.withColumn("predicted", prediction(model, with_f))
    drop = ["b_u", "b_i"] + (["p_u", "q_i"] if with_f else [])
    return scored.drop(*drop)


def score_holdout(split: DataFrame, model: BiasModel) -> DataFrame:
    test = split.where(F.col("split") == "test").select("review_id", "user_id", "item_id", "rating")
    return predict(test, model).select(
        "review_id", "user_id", "item_id", "rating", "predicted", "user_known", "item_known"
    )


def holdout_error(scored: DataFrame, mean: float | None) -> DataFrame:
    m = F.lit(mean).cast("double")
    return scored.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("predicted") - F.col("rating"))).alias("mae"),
        F.sqrt(F.avg(F.pow(m - F.col("rating"), 2))).alias("rmse_mean_only"),
        F.try_divide(F.sum(F.when(~F.col("user_known"), 1).otherwise(0)), F.count("*")).cast("double").alias("cold_users"),
    )


def dense_ids(spark: SparkSession, keys: DataFrame, key: str, id_col: str, path: str) -> DataFrame:
    """Assign 0..n-1 to distinct keys without a one-partition sort, and store the mapping.

    Each row's id is its partition's offset plus its index within the
    partition (taken from ``monotonically_increasing_id``).  The mapping is
    written once, so recomputation can never renumber it.
    """
    staged = materialize(spark, keys.select(key).distinct().withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()), f"{path}_staged")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    sizes = staged.groupBy("__pid").agg(F.count("*").alias("__n"))
    # One row per partition of the key table: small enough to rank in one task.
    from pyspark.sql import Window

    offsets = sizes.withColumn("__off", F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n"))
    mapping = staged.join(F.broadcast(offsets.select("__pid", "__off")), "__pid").select(
        key, (F.col("__off") + local).cast("int").alias(id_col)
    )
    return materialize(spark, mapping, path)


@dataclass
class Residuals:
    """What the bias model leaves of the training ratings, with dense ids for ALS."""

    rows: DataFrame  # uidx, iidx, residual
    users: DataFrame  # user_id, uidx
    items: DataFrame  # item_id, iidx


def residuals(spark: SparkSession, train: DataFrame, model: BiasModel, folder: str) -> Residuals:
    """Stored once, so that several fits can share them."""
    users = dense_ids(spark, train, "user_id", "uidx", f"{folder}/user_ids")
    items = dense_ids(spark, train, "item_id", "iidx", f"{folder}/item_ids")
    left = with_item_terms(with_user_terms(train, model), model).select(
        "user_id", "item_id", (F.col("rating") - raw_prediction(model)).alias("residual")
    )
    rows = left.join(users, "user_id").join(items, "item_id").select("uidx", "iidx", "residual")
    return Residuals(materialize(spark, rows, f"{folder}/residuals"), users, items)


def factor_solver(rank: int = FACTORS, epochs: int = EPOCHS, reg: float = REG, seed: int = 42):
    from pyspark.ml.recommendation import ALS

    return ALS(
        rank=rank, maxIter=epochs, regParam=reg, userCol="uidx", itemCol="iidx", ratingCol="residual",
        seed=seed, nonnegative=False, implicitPrefs=False, coldStartStrategy="nan",
    )


def factor_terms(fitted, left: Residuals) -> tuple[DataFrame, DataFrame]:
    """(user_id, factors), (item_id, factors) of a fitted ALS model."""
    to_double = F.transform(F.col("features"), lambda x: x.cast("double"))
    uf = fitted.userFactors.join(left.users, F.col("id") == F.col("uidx")).select("user_id", to_double.alias("factors"))
    itf = fitted.itemFactors.join(left.items, F.col("id") == F.col("iidx")).select("item_id", to_double.alias("factors"))
    return uf, itf


def fit_factors(spark: SparkSession, train: DataFrame, model: BiasModel, folder: str, rank: int = FACTORS,
                epochs: int = EPOCHS, reg: float = REG, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(user_id, factors), (item_id, factors) from ALS on the bias model's residuals."""
    left = residuals(spark, train, model, folder)
    uf, itf = factor_terms(factor_solver(rank, epochs, reg, seed).fit(left.rows), left)
    return materialize(spark, uf, f"{folder}/user_factors"), materialize(spark, itf, f"{folder}/item_factors")


def rmse(test: DataFrame, model: BiasModel, factors: tuple[DataFrame, DataFrame] = (None, None)) -> tuple[float | None, int]:
    """The root mean squared error over ``test`` (user_id, item_id, rating), and its number of rows."""
    error = F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2)))
    return tuple(predict(test.select("user_id", "item_id", "rating"), model, *factors).agg(error, F.count("*")).first())


TUNING_SCHEMA = "model string, regularisation double, validation_rows bigint, rmse double, chosen boolean, test_rmse double"


def tune_factors(spark: SparkSession, train: DataFrame, test: DataFrame, scale_row, folder: str,
                 candidates: tuple[float, ...] = (REG, 0.1, 0.3, 1.0), rank: int = FACTORS, parallel: int = 4) -> DataFrame:
    """Choose between the biases alone and factors at several regularisations, on validation rows taken from ``train``.

    All candidates are fitted on one stored table, several at a time.  The chosen model is fitted again on all
    of ``train`` and its terms are written to ``folder``; only then is ``test`` looked at.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target

    inner = materialize(spark, train_test_split(train.select("review_id", "user_id", "item_id", "rating")), f"{folder}/inner_split")
    fit, validation = inner.where("split = 'train'"), inner.where("split = 'test'")
    biases = fit_biases(fit, scale_row)
    base, n = rmse(validation, biases)
    rows = [["biases", None, n, base, False, None]]
    whole = fit_biases(train, scale_row)
    if n and fit.limit(1).count():
        left = residuals(spark, fit, biases, f"{folder}/inner")

        @inheritable_thread_target(spark)
        def measured(reg: float) -> list:
            terms = factor_terms(factor_solver(rank, reg=reg).fit(left.rows), left)
            return ["factors", reg, n, rmse(validation, biases, terms)[0], False, None]

        with ThreadPool(parallel) as pool:
            rows += pool.map(measured, candidates)
    best = min(rows, key=lambda r: (float("inf") if r[3] is None else round(r[3], 9), r[0] != "biases", -(r[1] or 0)))
    best[4] = True
    whole.terms().write.mode("overwrite").parquet(f"{folder}/chosen_biases")
    rows[0][5] = rmse(test, whole)[0]
    if best is not rows[0]:
        best[5] = rmse(test, whole, fit_factors(spark, train, whole, f"{folder}/chosen", rank, reg=best[1]))[0]
    return spark.createDataFrame([tuple(r) for r in rows], TUNING_SCHEMA)
