"""Renaming places in the configuration and both stores, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteospark import runs
from meteospark.operators.store import analytic_store, audit_store

START = dt.datetime(2024, 4, 30, 20)
CITIES = ["Oslo ", "Bergen", " Rome", "Rome", "  "]


def hour(n: int) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def contents(store) -> list[tuple]:
    return sorted((r.city, r.recorded_at, str(r.ingested_at), getattr(r, "id", 0)) for r in store.read().select("city", "recorded_at", "ingested_at", *(["id"] if "id" in store.columns else [])).collect())


def expected(before: list[tuple], first_only: bool) -> list[tuple]:
    rows = sorted(("Oslo" if c == "Oslo " else c, *rest) for c, *rest in before)
    if not first_only:
        return rows
    first = {}
    for row in sorted(rows, key=lambda r: (r[2] == "None", r[2], r[3])):
        first.setdefault(row[:2], row)
    return sorted(first.values())


REPORT = {("Oslo ", "Oslo", True, 8, 8, 4), (" Rome", "Rome", False, 0, 0, 0), ("  ", "", False, 0, 0, 0)}


def test_later_runs_use_the_corrected_tables(spark, mid_root, tmp_path):
    stores = str(tmp_path / "stores")
    report = runs.rename_places(spark, mid_root, store_dir=stores).where("renamed").collect()
    old = {r.old_city for r in report}
    assert old
    loaded = runs.ingest_run(spark, mid_root, stores)
    assert not {r.city for r in loaded.collect()} & old
    audit, analytic = runs._stores(spark, mid_root, stores)
    for store in (audit, analytic):
        assert not store.read().where(F.col("city").isin(list(old))).count()
    keys = audit.read().groupBy("city", "recorded_at").count()
    assert not keys.where("count > 1").count()
