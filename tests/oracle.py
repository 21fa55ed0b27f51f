"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["host_index", "url_index", "web_graph", "host_topics", "capture_topics", "directory_lines",
          "scored_pages", "list_lines", "category_members", "category_langlinks", "article_sites", "source_pages"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, data_dir: str, sql: str):
    """Return ``(spark_count, duck_count, only_spark, only_duck)``."""
    cols, drows = duck_rows(data_dir, sql)
    srows = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    s, d = multiset(srows), multiset(drows)
    return len(srows), len(drows), list((s - d).items())[:5], list((d - s).items())[:5]
