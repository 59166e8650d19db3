"""Every query that has reference SQL, against DuckDB running that SQL on the same tables.

Rows are compared as multisets with exact values (doubles included), after
normalising types; the top-k reports are also compared in order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from meteospark import runs
from meteospark.plans.reference_sql import QUERIES, reference_sql

TABLES = ["observations", "locations", "audit_rows", "api_payloads"]
ORDERED = {"condition_counts", "latest_days"}


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        v = float(v)
        return "NaN" if math.isnan(v) else v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_ | bool):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal | dt.date | dt.datetime | str):
        return v
    if pd.isna(v):
        return None
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool):
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want, strict=True) if g != w]
    assert not diffs, diffs[:5]


@pytest.mark.parametrize("query", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, query, scale):
    root = os.path.join(data_dir, scale)
    df = getattr(runs, query)(spark, root)
    cols, want = duck_rows(duck(root), reference_sql(query))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want, query in ORDERED)
