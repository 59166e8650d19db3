"""Filling gaps, retries, writers that take turns, and publications, with an invented service."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest
from pyspark.sql import functions as F

from meteospark import runs
from meteospark.operators.store import analytic_store, audit_store, compact
from meteospark.plans import jobs
from meteospark.sources.schemas import LOCATIONS, OBSERVATIONS

PLACES = [(i, f"Place{i}", "Testland", float(i), 0.0, "UTC", None, i != 4, dt.date(2024, 1, 1)) for i in range(1, 5)]


def every_hour():
    """A made-up service that knows every hour of every place."""

    def answer(url, params, row):
        first, last = (dt.datetime.fromisoformat(params[k]) for k in ("start_date", "end_date"))
        hours = [first + dt.timedelta(hours=h) for h in range(24 * ((last - first).days + 1))]
        arrays = {name: [1] * len(hours) for name in params["hourly"].split(",")}
        return 200, json.dumps({"hourly": {"time": [h.strftime("%Y-%m-%dT%H:%M") for h in hours], **arrays}}), None

    return answer


def observation(city: str, at: dt.datetime):
    return (city, "Testland", 1.0, 2.0, at, 10.0, 50.0, 0.0, 5.0, 1, dt.datetime(2024, 6, 1))


def test_gaps_are_filled_once(spark, tmp_path):
    start = dt.datetime(2024, 4, 29, 5)
    held = [0, 1, 2, 30, 31, 80]  # hours since the start, over two months
    rows = [observation(f"Place{i}", start + dt.timedelta(hours=h)) for i in (1, 2, 4) for h in held for _ in range(i)]
    root = tmp_path / "tables"
    spark.createDataFrame(PLACES, LOCATIONS).write.parquet(str(root / "locations"))
    spark.createDataFrame(rows, OBSERVATIONS).write.parquet(str(root / "observations"))
    audit_store(spark, str(root / "audit_rows")).read().drop("year_month").write.parquet(str(root / "audit_rows"))
    stores = str(tmp_path / "stores")

    def fill():
        return runs.backfill_gaps(spark, str(root), "made-up", stores, transport=every_hour(), pause_s=0.0)

    found = sorted((r.city, r.year_month, r.missing_before, r.filled_hours, r.missing_after) for r in fill().collect())
    # 43 hours of April, of which 5 are held, and 38 of May, of which 1 is held; the inactive place isn't asked for.
    assert found == [(f"Place{i}", m, n, n, 0) for i in (1, 2) for m, n in ((202404, 38), (202405, 37))]
    again = fill()
    assert again.count() == 0


def test_two_writers_give_no_double_key_or_id(spark, small_root, tmp_path):
    failed = []

    def ingest():
        try:
            runs.ingest_run(spark, small_root, store_dir=str(tmp_path)).collect()
        except Exception as e:
            failed.append(e)

    writers = [threading.Thread(target=ingest) for _ in range(2)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert not failed
    added = audit_store(spark, str(tmp_path / "audit_store")).read()
    counts = added.agg(F.count("*"), F.count_distinct("id"), F.count_distinct("city", "recorded_at")).first()
    assert counts[0] > 0 and len(set(counts)) == 1


def test_daily_refresh_publishes_its_marts(spark, small_root, tmp_path):
    report = {r.check_name for r in runs.daily_refresh(spark, small_root, store_dir=str(tmp_path)).collect()}
    assert "freshness" in report and len(report) > 1
    marts = runs.published_marts(spark.newSession(), str(tmp_path))
    stored = analytic_store(spark, str(tmp_path / "analytic_store"), runs._observations(spark, small_root)).read()
    days = stored.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull()).select("city", F.to_date("recorded_at")).distinct().count()
    assert marts.read(jobs.DAILY_TABLE).count() == days
    assert all(marts.read(name).count() for name in jobs.MART_KEYS)


def test_a_removed_month_stays_away(spark, tmp_path):
    store = analytic_store(spark, str(tmp_path / "store")).ensure()
    store.append(spark.createDataFrame([observation("A", dt.datetime(2024, m, 1)) for m in (5, 5, 6, 6)], OBSERVATIONS))
    compact(store, str(tmp_path / "copies"))
    (tmp_path / "store" / "year_month=202405").rename(tmp_path / "removed")
    assert [r.year_month for r in compact(store, str(tmp_path / "copies"), [202406]).collect()] == [202406]
    assert [r.year_month for r in compact(store, str(tmp_path / "copies")).collect()] == [202406]
