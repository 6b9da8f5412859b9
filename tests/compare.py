"""Comparing a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
import pandas as pd

TABLES = [
    "search_responses", "detail_pages", "observations", "legacy_listings", "legacy_details", "listing_dim",
    "snapshot_history", "refresh_queue", "image_catalog", "saved_searches",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, str) and v[:1] == "{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows(values, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in values), key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(out, columns)


def assert_same(spark_df, con, sql, name=""):
    cols, got = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: first differences {diff[:3]}"
