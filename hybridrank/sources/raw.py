"""Raw crawl tables with declared schemas.

The crawler hands over one row per page fetch.  Reading with a declared schema
keeps types stable (member names made of digits stay text) and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hybridrank.session import is_folder

ANIMES = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("synopsis", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("aired", T.StringType()),
        T.StructField("episodes", T.DoubleType()),
        T.StructField("members", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("ranked", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("favorites_anime", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("anime_uid", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scores", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

SCHEMAS = {"animes": ANIMES, "profiles": PROFILES, "reviews": REVIEWS}

# Key of each raw table: rows equal in key and crawled_at are copies.
KEYS = {"animes": "uid", "profiles": "profile", "reviews": "uid"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table (``animes``, ``profiles`` or ``reviews``) with its schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_raw(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read one raw table as a stream of fetches, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir.rstrip("/"))
