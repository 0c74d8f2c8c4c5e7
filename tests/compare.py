"""Result comparison helpers: DuckDB reference SQL against Spark output."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("feed_entries", "bib_files", "scholar_pages", "paper_corpus", "paper_vectors",
          "paper_labels", "taxonomy", "judgments")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), places)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(norm(x) for x in row) for row in rel.fetchall()), key=repr)


def assert_same(spark_df, con, sql):
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df, cols)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} expected"
    for g, e in zip(got, expected):
        assert g == e, f"\nspark:    {g}\nexpected: {e}"
