"""Plan shapes: no Python in the data path, no unpartitioned windows, pruning reaches scans."""

from __future__ import annotations

import os

import pytest

from meteospark import runs
from meteospark.operators import store as ST
from meteospark.plans import models, reports
from meteospark.plans.features import known_days
from meteospark.session import new_work_dir
from meteospark.sources.tables import read_table

PLANNED = [
    "latest_by_key", "staging", "daily_summary", "weekly_trends", "city_profile", "extreme_events",
    "severity_all_days", "severity_null_as_false", "code_label_counts", "version_stats",
    "store_divergence", "incomplete_days", "city_identity_conflicts", "severity_level_counts",
    "repeated_responses", "approx_dominant_weather", "layer_validation", "parse_payloads",
    "conform_audit", "audit_rejects",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED)
def test_no_python_and_no_single_partition_windows(spark, small_root, query):
    plan = plan_text(getattr(runs, query)(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
    # A window without partition keys (or a global sort) needs all rows in one task,
    # which shows as a single-partition exchange.
    assert "SinglePartition" not in plan


def test_daily_summary_has_two_exchanges(spark, small_root):
    plan = plan_text(runs.daily_summary(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan  # only the newest version goes through the window
    # Sorting before the first shuffle would hold all rows of the files a task reads.
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Sort [")


def test_staging_sorts_only_after_its_shuffle(spark, small_root):
    plan = plan_text(runs.staging(spark, small_root))
    # Plans are printed from the result down, so what comes later runs earlier.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Sort [")


def test_known_days_sort_versions_once(spark, small_root):
    plan = plan_text(known_days(read_table(spark, small_root, "observations")))
    # One shuffle for both windows, and one for the daily figures.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 1


def test_unusual_days_work_out_each_median_once(spark, small_root):
    plan = plan_text(runs.unusual_days(spark, small_root))
    assert plan.count("lambdafunction(abs(") == 1


def test_month_reads_prune_store_folders(spark, small_root):
    obs = read_table(spark, small_root, "observations")
    store = ST.analytic_store(spark, os.path.join(new_work_dir(spark, "prune"), "store")).ensure()
    store.append(obs)
    plan = plan_text(store.read_months([202407]))
    assert "PartitionFilters: [isnotnull(year_month" in plan and "202407" in plan
    assert "PushedFilters: [IsNotNull(recorded_at), GreaterThanOrEqual(recorded_at" in plan


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_short_reports_need_only_the_rows_they_narrow_to(spark, request, folder):
    stored = read_table(spark, request.getfixturevalue(folder), "observations")
    cities, days = reports.first_cities(stored, 2), reports.first_days(stored, 3)
    assert cities.select("city").distinct().count() == 2
    assert days.selectExpr("city", "to_date(recorded_at)").distinct().count() == 3
    assert reports.condition_counts(models.stage(cities), 2).collect() == reports.condition_counts(models.stage(stored), 2).collect()
    narrow, whole = (reports.latest_days(models.daily_summary(models.stage(rows)), 3).collect() for rows in (days, stored))
    assert narrow == whole
