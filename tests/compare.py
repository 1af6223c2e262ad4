"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("animes", "profiles", "reviews")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows_, digits: int = 6, show: int = 5) -> str:
    a, b = canon(spark_rows, digits), canon(duck_rows_, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark: {only_a}; only sql: {only_b}"
