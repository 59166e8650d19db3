"""Laws of the audit and analytic stores and of the jobs that write them."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from meteospark.operators import store as ST
from meteospark.operators.dedup import latest_by_key
from meteospark.plans import jobs, models
from meteospark.session import new_work_dir
from meteospark.sources import payloads as P
from meteospark.sources.schemas import AUDIT_COLUMNS, OBSERVATION_COLUMNS
from meteospark.sources.tables import read_table


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, small_root):
    return {t: read_table(spark, small_root, t) for t in ("locations", "observations", "audit_rows", "api_payloads")}


@pytest.fixture(scope="module")
def parsed(tables):
    return P.parse_payloads(P.classify(tables["api_payloads"], tables["locations"])).cache()


def _stores(spark, tables, name):
    work = new_work_dir(spark, name)
    audit = ST.audit_store(spark, os.path.join(work, "audit"), tables["audit_rows"])
    analytic = ST.analytic_store(spark, os.path.join(work, "analytic"), tables["observations"])
    return work, audit, analytic


def test_ingest_twice_adds_no_audit_row(spark, tables):
    work, audit, analytic = _stores(spark, tables, "ingest-twice")
    first = jobs.ingest_run(tables["api_payloads"], tables["locations"], audit, analytic, os.path.join(work, "r1"))
    after_one = rows(audit.read(), AUDIT_COLUMNS)
    latest_one = rows(latest_by_key(analytic.read().drop("year_month")))
    second = jobs.ingest_run(tables["api_payloads"], tables["locations"], audit, analytic, os.path.join(work, "r2"))
    assert rows(audit.read(), AUDIT_COLUMNS) == after_one
    assert rows(latest_by_key(analytic.read().drop("year_month"))) == latest_one
    assert second.agg(F.sum("audit_inserted")).first()[0] == 0
    r = first.agg(*[F.sum(c).alias(c) for c in ("rows_parsed", "audit_inserted", "audit_refused", "analytic_appended")]).first()
    assert r.audit_inserted + r.audit_refused <= r.rows_parsed == r.analytic_appended
    assert first.count() == tables["api_payloads"].select("location_id").distinct().count()


def test_restart_after_partial_write_matches_clean_run(spark, tables):
    payloads, locations = tables["api_payloads"], tables["locations"]
    _, clean_audit, clean_analytic = _stores(spark, tables, "clean")
    jobs.ingest_run(payloads, locations, clean_audit, clean_analytic, new_work_dir(spark, "clean-run"))
    _, audit, analytic = _stores(spark, tables, "partial")
    some_places = [r[0] for r in payloads.select("location_id").distinct().orderBy("location_id").limit(3).collect()]
    # A run that stopped after writing only some places, then the full batch again.
    jobs.ingest_run(payloads.where(F.col("location_id").isin(some_places)), locations, audit, analytic,
                    new_work_dir(spark, "partial-run"))
    jobs.ingest_run(payloads, locations, audit, analytic, new_work_dir(spark, "resume-run"))
    no_id = [c for c in AUDIT_COLUMNS if c != "id"]
    assert rows(audit.read(), no_id) == rows(clean_audit.read(), no_id)
    assert audit.read().select("id").distinct().count() == audit.read().count()
    assert rows(latest_by_key(analytic.read().drop("year_month"))) == rows(
        latest_by_key(clean_analytic.read().drop("year_month"))
    )


def test_append_keeps_every_row(spark, tables, parsed):
    _, _, analytic = _stores(spark, tables, "append")
    content = ST.append_observations(analytic, parsed)
    assert content.count() == tables["observations"].count() + parsed.count()
    assert content.where(F.col("year_month").isNull() != F.col("recorded_at").isNull()).count() == 0


def test_compaction_laws(spark, odd_root):
    obs = read_table(spark, odd_root, "observations")
    work = new_work_dir(spark, "compaction-test")
    store = ST.analytic_store(spark, os.path.join(work, "store")).ensure()
    store.append(obs)
    once = rows(ST.compact(store, os.path.join(work, "c1")))
    assert rows(latest_by_key(store.read().drop("year_month"))) == rows(latest_by_key(obs))
    twice = rows(ST.compact(store, os.path.join(work, "c2")))
    assert once == twice
    unkeyed = obs.where(F.col("city").isNull() | F.col("recorded_at").isNull()).count()
    assert len(once) == latest_by_key(obs).count() + unkeyed


def test_restore_from_audit_round_trips(spark, tables):
    restored = ST.restore_from_audit(tables["audit_rows"])
    assert restored.count() == tables["audit_rows"].count()
    assert latest_by_key(restored.drop("year_month")).count() == restored.count()


def test_incremental_refresh_equals_full_rebuild(spark, tables, parsed):
    work, _, analytic = _stores(spark, tables, "incremental")
    daily_path = os.path.join(work, "daily")
    jobs.build_daily_mart(tables["observations"], daily_path)
    batch = parsed.select(*OBSERVATION_COLUMNS)
    got = jobs.incremental_refresh(analytic.ensure(), batch, daily_path)
    full = models.daily_summary(models.stage(tables["observations"].unionByName(batch)))
    assert rows(got) == rows(full)


def test_compaction_resumes_after_a_stop_between_copy_and_swap(spark, odd_root):
    obs = read_table(spark, odd_root, "observations")
    work = new_work_dir(spark, "compaction-restart")
    store = ST.analytic_store(spark, os.path.join(work, "store")).ensure()
    store.append(obs)
    copies = os.path.join(work, "copies")
    month = sorted(r[0] for r in store.read().select("year_month").distinct().collect() if r[0] is not None)[0]
    # A stop after one month's compacted copy was completed but before it was swapped in.
    copy_dir = os.path.join(copies, f"month={month}")
    ST.compacted(store.read().where(F.col("year_month") == month)).write.mode("overwrite").parquet(copy_dir)
    open(os.path.join(copy_dir, "_COPY_COMPLETE"), "w").close()
    resumed = rows(ST.compact(store, copies))
    fresh = ST.analytic_store(spark, os.path.join(work, "fresh")).ensure()
    fresh.append(obs)
    assert resumed == rows(ST.compact(fresh, os.path.join(work, "fresh-copies")))
