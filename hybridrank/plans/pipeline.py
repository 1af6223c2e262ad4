"""The stages of the recommender, built once per job and stored where they are reused.

A ``Pipeline`` starts either from the raw crawl tables of a folder or from
given items, users and ratings tables (a sample, a subset).  Each stage is a
lazy plan; stages read by several later stages are written as Parquet below
the session's checkpoint folder and read back, which cuts the lineage and
lets a job survive lost executors without recomputing upstream work.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hybridrank.functions.text import default_stop_words
from hybridrank.operators import prepare, rating_model, recommend, sampling, similarity, tags
from hybridrank.session import new_run_folder
from hybridrank.sources.files import materialize
from hybridrank.sources.raw import read_raw

SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 1
TEST_FRACTION = 0.2
SPLIT_SEED = 42
SHORTLIST = 100
TOP_N = 10


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, *, items: DataFrame | None = None,
                 users: DataFrame | None = None, ratings: DataFrame | None = None,
                 stop_words: list[str] | None = None, work: str | None = None, store: bool = True,
                 fetched_before: datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.stop_words = list(stop_words) if stop_words is not None else default_stop_words(spark)
        self.work = work or new_run_folder(spark, "pipeline")
        self.store = store
        self.fetched_before = fetched_before
        self._memo: dict[str, object] = {}
        if items is not None:
            self._memo["items"] = items
        if users is not None:
            self._memo["users"] = users
        if ratings is not None:
            self._memo["ratings"] = ratings

    # -- plumbing ---------------------------------------------------------
    def _stage(self, name: str, build, store: bool | None = None):
        if name not in self._memo:
            value = build()
            if isinstance(value, DataFrame) and (self.store if store is None else store):
                value = materialize(self.spark, value, f"{self.work}/{name}")
            self._memo[name] = value
        return self._memo[name]

    def raw(self, table: str) -> DataFrame:
        if self.data_dir is None:
            raise ValueError("this pipeline was built from tables, not from a raw folder")
        fetches = read_raw(self.spark, self.data_dir, table)
        return fetches if self.fetched_before is None else fetches.where(F.col("crawled_at") < F.lit(self.fetched_before))

    def given(self, name: str, value: object) -> None:
        """Use ``value`` as the stage ``name`` instead of building it."""
        self._memo[name] = value

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    # -- current tables ---------------------------------------------------
    def items(self) -> DataFrame:
        return self._stage("items", lambda: prepare.load_items(self.raw("animes")))

    def users(self) -> DataFrame:
        return self._stage("users", lambda: prepare.load_users(self.raw("profiles")))

    def ratings(self) -> DataFrame:
        return self._stage("ratings", lambda: prepare.load_ratings(self.raw("reviews")))

    def best_pairs(self) -> DataFrame:
        return self._stage("best_pairs", lambda: prepare.best_rating_per_pair(self.ratings()))

    def liked(self) -> DataFrame:
        return self.best_pairs().where(F.col("liked")).select("user_id", "item_id")

    def favorites(self) -> DataFrame:
        return self._stage("favorites", lambda: prepare.user_favorites(self.users(), self.items()), store=False)

    def n_items(self) -> int:
        return self._stage("n_items", lambda: self.items().count())

    # -- tags and clusters ------------------------------------------------
    def vocabulary(self) -> DataFrame:
        return self._stage("vocabulary", lambda: tags.tag_vocabulary(self.items()), store=False)

    def vocab_list(self) -> list[str]:
        return self._stage("vocab_list", lambda: tags.vocabulary_list(self.vocabulary()))

    def tag_matrix(self) -> DataFrame:
        return self._stage("tag_matrix", lambda: tags.item_tag_matrix(self.items(), self.vocab_list()), store=False)

    def stand_in_clusters(self) -> DataFrame:
        return self._stage("stand_in_clusters", lambda: tags.stand_in_clusters(self.items()))

    # -- text -------------------------------------------------------------
    def cleaned(self) -> DataFrame:
        return self._stage("cleaned", lambda: similarity.clean_synopsis(self.items(), self.stop_words), store=False)

    def term_counts(self) -> DataFrame:
        return self._stage("term_counts", lambda: similarity.term_counts_from_items(self.items(), self.stop_words))

    def document_frequency(self) -> DataFrame:
        return self._stage("document_frequency",
                           lambda: similarity.document_frequency(self.term_counts(), self.n_items()), store=False)

    def weights(self) -> DataFrame:
        """item_id, term, weight, df."""
        return self._stage("weights", lambda: similarity.tfidf_weights(self.term_counts(), self.document_frequency()))

    def shortlists(self, scope: str, m: int = SHORTLIST) -> DataFrame:
        """'cluster': within the stand-in cluster; 'catalogue': the whole catalogue."""
        if scope == "cluster":
            return self._stage(f"shortlists_cluster_{m}", lambda: similarity.similar_items_in_cluster(
                self.stand_in_clusters(), self.weights(), m))
        return self._stage(f"shortlists_catalogue_{m}", lambda: similarity.similar_items(self.items(), self.weights(), m))

    def neighbours(self, scope: str) -> DataFrame:
        """seed_id, item_id of the shortlists.  Similarities take most of a shortlist's room, and recommenders do not need them."""
        if scope == "cluster":
            return self._stage("neighbours_cluster", lambda: similarity.similar_items_in_cluster(
                self.stand_in_clusters(), self.weights(), SHORTLIST).select("seed_id", "item_id"))
        return self._stage("neighbours_catalogue", lambda: similarity.similar_items(
            self.items(), self.weights(), SHORTLIST).select("seed_id", "item_id"))

    # -- rating model -----------------------------------------------------
    def split(self) -> DataFrame:
        return self._stage("split", lambda: sampling.train_test_split(
            prepare.usable_ratings(self.ratings()).select("review_id", "user_id", "item_id", "rating"),
            "review_id", TEST_FRACTION, SPLIT_SEED))

    def train(self) -> DataFrame:
        return self.split().where(F.col("split") == "train")

    def scale(self) -> DataFrame:
        return rating_model.rating_scale(self.ratings())

    def scale_row(self) -> Row:
        return self._stage("scale_row", lambda: self.scale().first())

    def bias_model(self) -> rating_model.BiasModel:
        def build():
            m = rating_model.fit_biases(self.train(), self.scale_row())
            m.users = materialize(self.spark, m.users, self.path("model_users"))
            m.items = materialize(self.spark, m.items, self.path("model_items"))
            return m
        return self._stage("bias_model", build)

    def factors(self, reg: float = rating_model.REG) -> tuple[DataFrame, DataFrame]:
        return self._stage(f"factors_{reg}", lambda: rating_model.fit_factors(
            self.spark, self.train(), self.bias_model(), self.path(f"factors_{reg}"), reg=reg))

    # -- recommendations --------------------------------------------------
    def requests(self) -> DataFrame:
        return self.best_pairs().select("user_id", F.col("item_id").alias("seed_id"))

    def recs(self, variant: str, annotated: bool = True, requests: DataFrame | None = None,
             n: int = TOP_N, model: str = "bias", exclude: DataFrame | None = None) -> DataFrame:
        """Results of one variant: 'cluster_text', 'cluster' or 'text'.

        Without ``requests`` the requests are the rated pairs (the seed is the
        rated title) and the results are stored.  Given requests (a few, or a
        grid) restrict the shortlists to their seeds.
        """
        if requests is not None or exclude is not None:
            return self._build_recs(variant, annotated, requests, n, model, exclude)
        key = f"recs_{variant}_{model}_{n}_{'a' if annotated else 'p'}"
        return self._stage(key, lambda: self._build_recs(variant, annotated, None, n, model, None))

    def _build_recs(self, variant, annotated, requests, n, model, exclude):
        bias = self.bias_model()
        uf = itf = None
        if model == "factors":
            uf, itf = self.factors()
        reqs = self.requests() if requests is None else requests
        if variant == "cluster":
            return recommend.recommend_cluster(reqs, self.stand_in_clusters(), bias, self.best_pairs(),
                                               self.items(), n, annotated, exclude)
        scope = "cluster" if variant == "cluster_text" else "catalogue"
        if requests is None:
            short = self.neighbours(scope)
        elif scope == "cluster":
            short = similarity.similar_items_in_cluster(self.stand_in_clusters(), self.weights(), SHORTLIST, seeds=reqs)
        else:
            short = similarity.similar_items(self.items(), self.weights(), SHORTLIST, seeds=reqs)
        return recommend.recommend_from_shortlists(reqs, short, bias, self.best_pairs(), self.items(), n, uf, itf,
                                                   annotated, exclude)

    def listed(self, variant: str) -> DataFrame:
        """user_id, seed_id, rank, item_id: the results of one variant for the rated pairs, without their predictions."""
        return self._stage(f"listed_{variant}", lambda: self._build_recs(variant, False, None, TOP_N, "bias", None).select(
            "user_id", "seed_id", "rank", "item_id"))

    # -- samples ----------------------------------------------------------
    def sampled(self) -> "Pipeline":
        """A pipeline over the seeded 20% samples of titles and members and their ratings."""
        def build():
            items = sampling.sample_fraction(self.items(), "item_id", SAMPLE_FRACTION, SAMPLE_SEED)
            users = sampling.sample_fraction(self.users(), "user_id", SAMPLE_FRACTION, SAMPLE_SEED)
            items = materialize(self.spark, items, self.path("sample_items"))
            users = materialize(self.spark, users, self.path("sample_users"))
            ratings = materialize(self.spark, prepare.restrict_ratings(self.ratings(), items, users),
                                  self.path("sample_ratings"))
            return Pipeline(self.spark, None, items=items, users=users, ratings=ratings,
                            stop_words=self.stop_words, work=self.path("sample"), store=self.store)
        return self._stage("sampled", build)
