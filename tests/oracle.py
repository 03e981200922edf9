"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_tables(sf_dir: str, names=("shop_events", "item_properties", "category_tree")):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{sf_dir}/{n}.parquet')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized_rows(rows, places=6):
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql, places=6):
    expected = con.execute(sql).fetchall()
    exp_cols = [d[0] for d in con.description]
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got = normalized_rows(spark_rows(spark_df), places)
    want = normalized_rows(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
