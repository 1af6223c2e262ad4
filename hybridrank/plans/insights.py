"""Descriptive jobs over the current tables: rating summaries, tags, favourites, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.operators import approximate, summaries, tags
from hybridrank.plans.pipeline import Pipeline


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: current reviews, ratings, mean rating, share of likes and distinct reviewers."""
    p = Pipeline(spark, data_dir)
    return summaries.item_rating_summary(p.ratings(), p.items())


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: reviews, ratings, mean rating, likes and distinct titles."""
    return summaries.user_rating_summary(Pipeline(spark, data_dir).ratings())


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of current ratings, with missing ratings as the null row."""
    return summaries.rating_histogram(Pipeline(spark, data_dir).ratings())


def most_reviewed_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n titles with the most current reviews."""
    p = Pipeline(spark, data_dir)
    return summaries.most_reviewed(summaries.item_rating_summary(p.ratings(), p.items()), n)


def top_rated_items_per_tag(spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 5) -> DataFrame:
    """The n best-rated titles of each genre tag among titles with at least min_ratings ratings."""
    p = Pipeline(spark, data_dir)
    return summaries.top_rated_per_tag(p.items(), summaries.item_rating_summary(p.ratings(), p.items()), n, min_ratings)


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre tags in code-point order with their title counts."""
    return Pipeline(spark, data_dir).vocabulary()


def item_tag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's genres as a 0/1 vector over the tag vocabulary."""
    return Pipeline(spark, data_dir).tag_matrix()


def item_genre_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's tags joined by single spaces."""
    return tags.item_genre_text(Pipeline(spark, data_dir).items())


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genre tags share a title."""
    p = Pipeline(spark, data_dir)
    return tags.tag_cooccurrence(p.items(), p.vocabulary())


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: titles carrying it, ratings of those titles and their mean."""
    p = Pipeline(spark, data_dir)
    return tags.tag_popularity(p.items(), p.ratings(), p.vocabulary())


def best_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One known rating per (member, title): the largest, with its like flag and review count."""
    return Pipeline(spark, data_dir).best_pairs()


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's favourite entries as rows, marked when the title is in the catalogue."""
    return Pipeline(spark, data_dir).favorites()


def favorites_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member with favourites: how many are known, rated and liked."""
    p = Pipeline(spark, data_dir)
    return summaries.favorites_rating_agreement(p.favorites(), p.best_pairs())


def co_liked_items(spark: SparkSession, data_dir: str, min_common: int = 3) -> DataFrame:
    """Pairs of titles liked by at least min_common common members."""
    return summaries.co_liked_items(Pipeline(spark, data_dir).best_pairs(), min_common)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per title (HyperLogLog++, exact for small titles)."""
    return approximate.approx_distinct_reviewers(Pipeline(spark, data_dir).ratings())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles and median of each title's ratings."""
    return approximate.approx_rating_quantiles(Pipeline(spark, data_dir).ratings())


def approx_heavy_items(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Titles holding at least phi of all reviews, with their share."""
    return approximate.heavy_items(Pipeline(spark, data_dir).ratings(), phi)
