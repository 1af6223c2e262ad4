"""Pairs within genre clusters."""

from pyspark.sql import functions as F

from hybridrank.operators import tags


def test_a_large_cluster_is_paired_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(tags, "SEEDS_PER_TASK", 50)
    clusters = spark.range(1, 301, 1, 1).select(F.col("id").alias("item_id"), F.when(F.col("id") > 290, "Drama").otherwise("Action").alias("cluster"))
    pairs = tags.cluster_mates(clusters)
    assert pairs.groupBy("cluster", "cluster_size").count().sort("cluster").collect() == [("Action", 290, 290 * 289), ("Drama", 10, 90)]
    assert pairs.distinct().count() == pairs.count()
    shares = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert max(shares) < sum(shares) / 2
