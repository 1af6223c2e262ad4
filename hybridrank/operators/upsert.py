"""Upsert of latest-fetch rows into a stored Parquet table.

The rows lie in hash buckets of their key, and a small manifest names the folder of each bucket.  A batch
rewrites only the buckets it touches: the stored rows of those buckets and the batch are reduced to the
newest row per key (greatest ``crawled_at``, ties broken by the other columns) and written to a new
folder.  Then one rename publishes the next manifest.  A job stopped before that leaves the table as it
was, and readers see either all of a batch or nothing of it.  Because the merge keeps the newest row,
applying a batch twice, or a batch older than the stored rows, changes nothing.

Folders that no manifest names any more stay until they are cleared by whoever owns the table.  A table
has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.operators.prepare import dedup_keep_last
from hybridrank.session import list_names, publish_file

BUCKETS = 16
BUCKET_COL = "__bucket"
_MANIFEST = "manifest-"


def _current(spark: SparkSession, table: str) -> tuple[int, dict]:
    """The number and content of the newest manifest; 0 and no buckets for a new table."""
    versions = [int(n[len(_MANIFEST):]) for n in list_names(spark, table) if n.startswith(_MANIFEST)]
    if not versions:
        return 0, {"buckets": {}}
    text = spark.read.text(f"{table}/{_MANIFEST}{max(versions)}", wholetext=True).first()[0]
    return max(versions), json.loads(text)


def _rows(spark: SparkSession, table: str, manifest: dict, buckets: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(manifest["schema"])
    paths = [f"{table}/{manifest['buckets'][b]}/{BUCKET_COL}={b}" for b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's current rows, or None if nothing was ever merged into it."""
    version, manifest = _current(spark, table)
    return _rows(spark, table, manifest, list(manifest["buckets"])) if version else None


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, key: str,
                  order_col: str = "crawled_at", buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into ``table``, keeping the newest row per ``key``."""
    version, manifest = _current(spark, table)
    buckets = manifest.get("count", buckets)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]
    if version and not touched:
        return
    merged = batch
    if version:
        merged = _rows(spark, table, manifest, [b for b in touched if b in manifest["buckets"]]).select(*batch.columns).unionByName(batch)
    folder = f"data-{uuid.uuid4().hex[:12]}"
    dedup_keep_last(merged, key, [order_col]).withColumn(BUCKET_COL, bucket).write.partitionBy(BUCKET_COL).parquet(f"{table}/{folder}")
    following = {"count": buckets, "schema": batch.schema.jsonValue(), "buckets": manifest["buckets"] | dict.fromkeys(touched, folder)}
    publish_file(spark, f"{table}/{_MANIFEST}{version + 1}", json.dumps(following))
