"""Table sinks and scans: Parquet stage tables, CSV checkpoints, per-member output.

Stage tables are Parquet.  CSV is offered for hand-over to other tools: it is
written with a header, quotes and escapes doubled, no trimming, and arrays
joined into one text field; it is read back with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.session import release_shuffles

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A null is written as an unquoted empty field, an empty string as "".
    "nullValue": "",
    "emptyValue": '""',
}

# A quoted empty field is read as this marker and turned back into '' after the
# scan; an unquoted empty field is null.  (Spark's reader would otherwise read
# both as null.)
EMPTY_MARKER = "\u0000empty\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "mode": "FAILFAST",
}


def _unmark(c: Column) -> Column:
    return F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c)

LIST_SEPARATOR = ", "


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of the written table.

    This cuts the lineage: later stages read the stored table and a lost
    executor never forces the upstream stages to run again.
    """
    df.write.mode("overwrite").parquet(path)
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), LIST_SEPARATOR).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder; array columns become one ', '-joined field."""
    _csv_ready(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder or file.

    With a schema, array<string> columns are read as text and split back on
    ', ' (an empty field gives an empty array).  Without one, types are inferred.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    df = reader.schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            c = _unmark(F.col(f.name))
            cols.append(
                F.when(c.isNull() | (c == ""), F.array().cast(f.dataType))
                .otherwise(F.split(c, LIST_SEPARATOR))
                .alias(f.name)
            )
        elif isinstance(f.dataType, T.StringType):
            cols.append(_unmark(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def folder_scan(spark: SparkSession, path: str, schema: T.StructType, pattern: str = "*.csv") -> DataFrame:
    """Read every result file matching ``pattern`` below ``path``; other files are ignored."""
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("pathGlobFilter", pattern)
        .schema(schema)
        .csv(path)
    )
    return df.select(*[
        _unmark(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def per_user_sink(df: DataFrame, path: str, buckets: int, user_col: str = "user_id", mode: str = "append") -> None:
    """Write results partitioned by a hash bucket of the member id.

    One folder per bucket keeps the file count bounded however many members
    there are; a lookup of one member prunes to one bucket folder.
    """
    (
        df.withColumn("user_bucket", F.pmod(F.xxhash64(F.col(user_col)), F.lit(buckets)).cast("int"))
        .repartition("user_bucket")
        .write.mode(mode)
        .partitionBy("user_bucket")
        .parquet(path)
    )
