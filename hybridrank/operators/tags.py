"""Genre tags: vocabulary, 0/1 vectors, display text, co-occurrence, stand-in clusters.

The tag vocabulary is the fixed genre list of the site; it is small whatever
the catalogue size, so it is the only thing brought to the driver (to build the
vector layout).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrank.operators.skew import salted_join

#: Seeds of one cluster that a task pairs with all of it.
SEEDS_PER_TASK = 4_000


def tag_vocabulary(items: DataFrame) -> DataFrame:
    """tag, tag_index (0-based, code-point order), items (titles carrying the tag)."""
    counts = items.select("item_id", F.explode(F.array_distinct("tags")).alias("tag")).groupBy("tag").agg(
        F.count("*").alias("items")
    )
    # The vocabulary is the genre list: a few dozen rows, ranked in one task.
    w = Window.orderBy("tag")
    return counts.select("tag", (F.row_number().over(w) - 1).cast("int").alias("tag_index"), "items")


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    rows = vocabulary.select("tag", "tag_index").collect()
    return [r["tag"] for r in sorted(rows, key=lambda r: r["tag_index"])]


def item_tag_matrix(items: DataFrame, vocab: list[str]) -> DataFrame:
    """item_id, features (1.0 where the item carries the tag, vocabulary order), tag_count."""
    layout = F.array(*[F.lit(t) for t in vocab]) if vocab else F.array().cast("array<string>")
    features = F.transform(layout, lambda t: F.array_contains(F.col("tags"), t).cast("double"))
    return items.select("item_id", features.alias("features")).withColumn(
        "tag_count", F.size(F.filter("features", lambda x: x == 1.0)).cast("int")
    )


def item_genre_text(items: DataFrame) -> DataFrame:
    """item_id, genres_text: tags joined by one space; untagged gives ''."""
    return items.select("item_id", F.array_join(F.coalesce("tags", F.array().cast("array<string>")), " ").alias("genres_text"))


def tag_pairs(tags_col: str = "tags"):
    """Column: array of struct(a, b) for every pair of distinct tags a < b of one item."""
    s = F.array_sort(F.array_distinct(F.col(tags_col)))
    return F.flatten(
        F.transform(s, lambda a, i: F.transform(F.slice(s, i + 2, F.greatest(F.size(s), F.lit(1))), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )


def tag_cooccurrence(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """tag_a, tag_b, items (titles carrying both), share = items / titles carrying tag_a."""
    pairs = items.select(F.explode(tag_pairs()).alias("p")).groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count("*").alias("items")
    )
    carriers = F.broadcast(vocabulary.select(F.col("tag").alias("tag_a"), F.col("items").alias("carriers")))
    return pairs.join(carriers, "tag_a").select(
        "tag_a", "tag_b", "items", (F.col("items") / F.col("carriers")).alias("share")
    )


def tag_popularity(items: DataFrame, ratings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """tag, items, ratings (non-null ratings of titles carrying it), mean_rating.

    Ratings are first reduced to one row per title, so the hot title costs one
    row before its tags are attached.
    """
    per_item = ratings.where(F.col("rating").isNotNull() & F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s")
    )
    item_tags = items.select("item_id", F.explode(F.array_distinct("tags")).alias("tag"))
    per_tag = item_tags.join(per_item, "item_id", "left").groupBy("tag").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"), F.sum("s").alias("s")
    )
    return vocabulary.select("tag", "items").join(per_tag, "tag", "left").select(
        "tag",
        "items",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.try_divide(F.col("s"), F.col("ratings")).alias("mean_rating"),
    )


def stand_in_clusters(items: DataFrame) -> DataFrame:
    """item_id, cluster: the item's smallest tag in code-point order, '' for untagged items."""
    return items.select("item_id", F.coalesce(F.array_min("tags"), F.lit("")).alias("cluster"))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size"))


def cluster_mates(clusters: DataFrame) -> DataFrame:
    """seed_id, item_id, cluster, cluster_size: every ordered pair of different items of one cluster.

    A small table of titles makes very many pairs, so seeds are spread over all tasks first, and those of a large cluster over several.
    """
    parts = int(clusters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = F.broadcast(cluster_sizes(clusters))  # one row for each cluster
    left = clusters.join(sizes, "cluster").select(F.col("item_id").alias("seed_id"), "cluster", "cluster_size").repartition(parts, "seed_id")
    pairs = salted_join(left, clusters.select("item_id", "cluster"), "cluster", salt_by=["seed_id"], rows_per_task=SEEDS_PER_TASK)
    return pairs.where(F.col("seed_id") != F.col("item_id")).select("seed_id", "item_id", "cluster", "cluster_size")
