"""Text similarity: cleaned synopses, TF-IDF weights, cosine pairs, shortlists.

Weights live in a long table ``(item_id, term, weight)``; no dense matrix is
ever built.  Texts nearly all share a word, so shortlists and close pairs come from stored blocks of
vectors (see ``vector_blocks``).  Vectors that rarely meet use ``cosine_pairs``, an inverted-index join on
``term`` followed by a map-side combined sum per pair.  The titles of a very common term are cut
into blocks of fixed size that are paired block by block, so the largest unit of
work does not grow with the catalogue.  Seeds with fewer than ``m``
positive neighbours are padded with zero-similarity titles of lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrank.functions.text import CLITIC_PATTERN, PLAIN_WORD, TOKEN_PATTERN, terms
from hybridrank.operators.groups import sized, stored
from hybridrank.operators.vector_blocks import close_vectors, nearest_by_index, nearest_vectors, store_vectors

DEFAULT_M = 100
ROUND = 9
# Titles of one term that are paired in one block; a block forms at most the square of it.
BLOCK_TITLES = 5_000


def kept_tokens(items: DataFrame, stop_words: list[str]) -> DataFrame:
    """item_id, pos, token: the plain word tokens of each synopsis in order, stop words removed.

    Tokens are exploded to rows so the clitic cut, the plain-word test and the
    stop-word lookup (a hash set) run as code-generated row expressions.
    """
    # Tokenising is CPU-bound on few bytes: spread titles over the tasks by item_id,
    # which is also the partitioning the per-title aggregations need.
    spread = items.repartition("item_id")
    raw = spread.select("item_id", F.posexplode(
        F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(TOKEN_PATTERN), 0)).alias("pos", "tok"))
    cut = F.regexp_replace(F.col("tok"), CLITIC_PATTERN, "")
    stops = sorted(set(stop_words))
    keep = cut.rlike(PLAIN_WORD)
    if stops:
        keep = keep & ~F.lower(cut).isin(stops)
    return raw.select("item_id", "pos", cut.alias("token")).where(keep)


def clean_synopsis(items: DataFrame, stop_words: list[str]) -> DataFrame:
    """item_id, cleaned: plain word tokens of the synopsis, stop words removed, joined by spaces."""
    per_item = kept_tokens(items, stop_words).groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("__t"))
    joined = per_item.select("item_id", F.array_join(F.transform("__t", lambda x: x["token"]), " ").alias("cleaned"))
    return items.select("item_id").join(joined, "item_id", "left").select(
        "item_id", F.coalesce("cleaned", F.lit("")).alias("cleaned"))


def term_counts_from_items(items: DataFrame, stop_words: list[str], min_length: int = 2) -> DataFrame:
    """item_id, term, count: lower-case kept tokens of at least ``min_length`` characters."""
    stops = sorted(set(stop_words))
    term = F.lower(F.col("token"))
    keep = F.char_length(term) >= min_length
    if stops:
        keep = keep & ~term.isin(stops)
    return (
        kept_tokens(items, stop_words).select("item_id", term.alias("term")).where(keep)
        .groupBy("item_id", "term").agg(F.count("*").alias("count"))
    )


def term_counts(cleaned: DataFrame, stop_words: list[str]) -> DataFrame:
    """item_id, term, count from already cleaned text."""
    return (
        cleaned.select("item_id", F.explode(terms(F.col("cleaned"), stop_words)).alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("count"))
    )


def document_frequency(counts: DataFrame, n_docs: int) -> DataFrame:
    """term, df, idf with idf = ln((1 + D) / (1 + df)) + 1."""
    return counts.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", "df", (F.log((1.0 + F.lit(float(n_docs))) / (1.0 + F.col("df"))) + 1.0).alias("idf")
    )


def tfidf_weights(counts: DataFrame, dfs: DataFrame) -> DataFrame:
    """item_id, term, weight, df: count * idf scaled to unit length per item.

    Only what is known of each term and each item travels; the counts, of which there are many more, stay where they are.
    """
    spark = counts.sparkSession
    raw = counts.join(sized(stored(spark, dfs, "terms")), "term").select("item_id", "term", "df", (F.col("count") * F.col("idf")).alias("raw"))
    norms = raw.groupBy("item_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(sized(stored(spark, norms, "lengths")), "item_id").select("item_id", "term", (F.col("raw") / F.col("norm")).alias("weight"), "df")


def _block_sides(weights: DataFrame, keys: list[str], ordered: bool) -> tuple[DataFrame, DataFrame]:
    """Both sides of the term self-join, with ``i`` and ``j``, the blocks that a row takes part in.

    With ``ordered``, only blocks ``i <= j`` meet, which holds each unordered pair once.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("df") / F.lit(BLOCK_TITLES))).cast("int")
    w = weights if "df" in weights.columns else weights.join(weights.groupBy("term").agg(F.count("*").alias("df")), "term")
    w = w.select("item_id", *keys, "weight", blocks.alias("__n")).withColumn("__own", F.pmod(F.xxhash64("item_id"), F.col("__n")).cast("int"))
    low, high = (F.col("__own"), F.col("__own")) if ordered else (F.lit(0), F.col("__n") - 1)
    left = w.select(F.col("item_id").alias("seed_id"), *keys, F.col("weight").alias("w1"), F.col("__own").alias("__i"),
                    F.explode(F.sequence(low, F.col("__n") - 1)).alias("__j"))
    right = w.select("item_id", *keys, F.col("weight").alias("w2"), F.col("__own").alias("__j"),
                     F.explode(F.sequence(F.lit(0), high)).alias("__i"))
    return left, right


def cosine_pairs(weights: DataFrame, block: str | None = None, seeds: DataFrame | None = None) -> DataFrame:
    """seed_id, item_id, similarity for different items sharing a term.

    ``weights`` has item_id, term, weight and, if known, df (and ``block`` when
    given, e.g. a cluster label: only pairs within one block are formed).
    ``seeds`` optionally restricts the left side to the requested seed ids.
    """
    keys = ["term"] + ([block] if block else [])
    left, right = _block_sides(weights, keys, ordered=seeds is None)
    if seeds is not None:
        left = left.join(seeds.select(F.col("seed_id")).distinct(), "seed_id", "left_semi")
    joined = left.join(right, keys + ["__i", "__j"])
    product = F.sum(F.col("w1") * F.col("w2")).alias("similarity")
    if seeds is not None:
        return joined.where(F.col("seed_id") != F.col("item_id")).groupBy("seed_id", "item_id").agg(product)
    # Cosine is symmetric: form each unordered pair once, sum it, then emit both orders.
    once = joined.where((F.col("__i") < F.col("__j")) | (F.col("seed_id") < F.col("item_id")))
    half = once.groupBy(F.least("seed_id", "item_id").alias("a"), F.greatest("seed_id", "item_id").alias("b")).agg(product)
    both = F.array(F.struct(F.col("a").alias("seed_id"), F.col("b").alias("item_id")),
                   F.struct(F.col("b").alias("seed_id"), F.col("a").alias("item_id")))
    return half.select(F.explode(both).alias("__p"), "similarity").select("__p.seed_id", "__p.item_id", "similarity")


def _rank(df: DataFrame, m: int) -> DataFrame:
    w = Window.partitionBy("seed_id").orderBy(F.round("similarity", ROUND).desc(), F.col("item_id").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= m)


def _seeds_only(owners: DataFrame, seeds: DataFrame | None) -> DataFrame:
    return owners if seeds is None else owners.join(seeds.select(F.col("seed_id").alias("item_id")).distinct(), "item_id", "left_semi")


def _shortlists(owners: DataFrame, weights: DataFrame, m: int, seeds: DataFrame | None) -> DataFrame:
    """The m most similar titles of each seed among the ``owners`` (item_id, kind) of its kind."""
    spark = owners.sparkSession
    stored = store_vectors(spark, owners, weights)
    left = stored if seeds is None else store_vectors(spark, _seeds_only(owners, seeds), weights)
    return _rank(nearest_vectors(spark, left, stored, m), m).select("seed_id", "rank", "item_id", "similarity")


def similar_items(items: DataFrame, weights: DataFrame, m: int = DEFAULT_M, seeds: DataFrame | None = None) -> DataFrame:
    """seed_id, rank, item_id, similarity: the m most similar other titles of each seed.

    Seeds with fewer than m positive neighbours are filled up with the titles
    of lowest id at similarity 0.
    """
    return _shortlists(items.select("item_id", F.lit(0).alias("kind")), weights, m, seeds)


def similar_items_in_cluster(clusters: DataFrame, weights: DataFrame, m: int = DEFAULT_M,
                             seeds: DataFrame | None = None) -> DataFrame:
    """seed_id, rank, item_id, similarity: the m most similar titles of the seed's cluster.

    ``clusters`` is (item_id, cluster).  IDF stays catalogue-wide: the weights
    are computed once for the whole catalogue and only the pairs are blocked.
    Seeds with fewer than m positive neighbours are filled up with the
    cluster's titles of lowest id at similarity 0.
    """
    return _shortlists(clusters.select("item_id", F.col("cluster").alias("kind")), weights, m, seeds)


def close_titles(weights: DataFrame, least: float = 0.0) -> DataFrame:
    """seed_id, item_id, similarity for different titles that share a term and have a cosine of at least ``least``."""
    stored = store_vectors(weights.sparkSession, weights.select("item_id", F.lit(0).alias("kind")).distinct(), weights)
    return close_vectors(weights.sparkSession, stored, stored, least)


def pair_similarity(pairs: DataFrame, weights: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Exact cosine of given pairs (absent shared terms give 0): pairs plus ``similarity``."""
    distinct = pairs.select(a, b).distinct()
    wa = weights.select(F.col("item_id").alias(a), "term", F.col("weight").alias("wa"))
    wb = weights.select(F.col("item_id").alias(b), "term", F.col("weight").alias("wb"))
    dots = (
        distinct.join(wa, a)
        .join(wb, [b, "term"])
        .groupBy(a, b)
        .agg(F.sum(F.col("wa") * F.col("wb")).alias("similarity"))
    )
    return pairs.join(dots, [a, b], "left").withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))


def near_duplicates(weights: DataFrame, items: DataFrame, threshold: float = 0.95) -> DataFrame:
    """item_a < item_b with cosine at least ``threshold``, with both titles."""
    pairs = close_titles(weights, threshold).where(F.col("seed_id") < F.col("item_id")).toDF("item_a", "item_b", "similarity")
    titles = items.select("item_id", "title")
    return (
        pairs.join(titles.toDF("item_a", "title_a"), "item_a", "left")
        .join(titles.toDF("item_b", "title_b"), "item_b", "left")
        .select("item_a", "item_b", "similarity", "title_a", "title_b")
    )


# Length of the part of a title's vector that the approximate index may leave out.
DROPPED_NORM = 0.15
# Candidates compared exactly for each title wanted.
CANDIDATES_EACH = 3


def approx_similar_items(weights: DataFrame, m: int = DEFAULT_M, dropped: float = DROPPED_NORM,
                         candidates: int = CANDIDATES_EACH) -> DataFrame:
    """Shortlists of positive neighbours from an index without each title's lightest terms.

    Terms that only one title has can pair with nothing and are left out first.  Of the others, a title lists the
    heaviest until the rest of its vector is no longer than ``dropped``.  The sum over listed terms is then at most
    twice ``dropped`` below the cosine.  So with the best ``candidates * m`` titles by that sum compared exactly, a title can be
    missed only if as many others have a cosine that is at most so much lower.  Common terms are light, so they leave
    most lists, and with them most of the join.  Seeds that meet no other title in the index get their exact neighbours.
    """
    shared = weights.where(F.col("df") > 1)
    lightest = Window.partitionBy("item_id").orderBy(F.col("weight"), F.col("term"))
    heaviest = Window.partitionBy("item_id")
    rest = shared.withColumn("__rest", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(lightest)))
    rest = rest.withColumn("__most", F.max("__rest").over(heaviest))
    listed = rest.where((F.col("__rest") > F.lit(dropped)) | (F.col("__rest") == F.col("__most"))).select("item_id", "term", "df", "weight")
    spark = weights.sparkSession
    owners = stored(spark, shared.select("item_id", F.lit(0).alias("kind")).distinct(), "indexed-titles")
    whole = store_vectors(spark, owners, shared)
    near = stored(spark, nearest_by_index(spark, store_vectors(spark, owners, listed), whole, m, candidates * m), "indexed-neighbours")
    missed = owners.join(near.select(F.col("seed_id").alias("item_id")).distinct(), "item_id", "left_anti")
    alone = nearest_vectors(spark, store_vectors(spark, missed, shared), whole, m).where("similarity > 0")
    return _rank(near.unionByName(alone), m).select("seed_id", "rank", "item_id", "similarity")
