"""Data checks on inputs with known faults, freshness limits, and dedup laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteospark.operators import quality as Q
from meteospark.operators.dedup import latest_by_key
from meteospark.plans import jobs, models
from meteospark.session import new_work_dir
from meteospark.sources.schemas import OBSERVATIONS
from meteospark.sources.tables import read_table

D = dt.datetime


def obs_rows(spark, data):
    return spark.createDataFrame(data, OBSERVATIONS)


def test_checks_count_known_faults(spark):
    # Invented rows: a day with only NULL temperatures, and one key stored three times.
    data = [
        ("Alpha", "Testland", 0.0, 0.0, D(2024, 7, 1, h), None, 50.0, 0.0, 5.0, 0, D(2024, 7, 2))
        for h in range(3)
    ] + [
        ("Beta", "Testland", 0.0, 0.0, D(2024, 7, 1, 0), 20.0, 50.0, 0.0, 5.0, 0, D(2024, 7, 2)),
    ]
    published = jobs.publish_models(obs_rows(spark, data), new_work_dir(spark, "faulty-models"))
    report = {(r.table_name, r.check_name, r.columns): r for r in jobs.check_suite(published).collect()}
    assert len(report) == 22
    daily_temp = report[("mart_daily_weather_summary", "not_null", "avg_temp_c")]
    assert (daily_temp.failures, daily_temp.status) == (1, "fail")
    assert report[("stg_weather", "accepted_values", "weather_description")].failures == 0
    assert report[("mart_daily_weather_summary", "unique_combination", "city,record_date")].failures == 0

    # Labels Hail, Hail, NULL: one distinct value outside the list; NULL passes.
    labels = spark.createDataFrame([("Hail",), ("Hail",), (None,), ("Clear Sky",)], "weather_description string")
    assert Q.accepted_values(labels, "weather_description", ["Clear Sky"]).first().failures == 1
    # One key three times, another once: one failing group.
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 1)], "city string, d int")
    assert Q.unique_combination(keys, ["city", "d"]).first().failures == 1
    assert Q.not_null(labels, "weather_description").first().failures == 1


@pytest.mark.parametrize(
    "age, status",
    [
        (dt.timedelta(hours=25), "pass"),
        (dt.timedelta(hours=25, seconds=1), "warn"),
        (dt.timedelta(hours=49), "warn"),
        (dt.timedelta(hours=49, seconds=1), "error"),
        (dt.timedelta(hours=49, microseconds=500_000), "warn"),  # 176400.5 s truncates to 176400
    ],
)
def test_freshness_limits(spark, age, status):
    as_of = D(2024, 8, 1, 6, 30)
    df = obs_rows(spark, [("A", "T", 0.0, 0.0, D(2024, 7, 1), 1.0, 1.0, 1.0, 1.0, 0, as_of - age)])
    row = Q.freshness(df, as_of).first()
    assert row.status == status
    assert row.age_seconds == int(age.total_seconds())


def test_freshness_of_empty_table_is_error(spark):
    row = Q.freshness(obs_rows(spark, []), D(2024, 8, 1)).first()
    assert (row.newest_ingested_at, row.age_seconds, row.status) == (None, None, "error")


def test_newest_version_wins_whole_row(spark):
    data = [
        ("A", "T", 0.0, 0.0, D(2024, 7, 1), 21.0, 60.0, 1.0, 5.0, 61, D(2024, 7, 2)),
        ("A", "T", 0.0, 0.0, D(2024, 7, 1), None, 61.0, 1.0, 5.0, 61, D(2024, 7, 3)),  # newer, NULL wins
        ("A", "T", 0.0, 0.0, D(2024, 7, 2), float("nan"), 1.0, 1.0, 1.0, 1, D(2024, 7, 3)),
        ("A", "T", 0.0, 0.0, D(2024, 7, 2), 5.0, 1.0, 1.0, 1.0, 1, D(2024, 7, 3)),  # tie: 5.0 before NaN
        ("a", "T", 0.0, 0.0, D(2024, 7, 1), 1.0, 1.0, 1.0, 1.0, 1, D(2024, 7, 1)),  # other key (case)
        (None, "T", 0.0, 0.0, D(2024, 7, 1), 1.0, 1.0, 1.0, 1.0, 1, D(2024, 7, 9)),  # dropped
    ]
    got = {(r.city, r.recorded_at): r for r in latest_by_key(obs_rows(spark, data)).collect()}
    assert len(got) == 3
    assert got[("A", D(2024, 7, 1))].temperature_c is None
    assert got[("A", D(2024, 7, 2))].temperature_c == 5.0
    staged = models.stage(obs_rows(spark, data[2:3]))
    assert staged.first().temperature_c is None  # NaN becomes NULL in staging


def test_older_versions_change_nothing(spark, odd_root):
    obs = read_table(spark, odd_root, "observations")
    base = latest_by_key(obs)
    older = obs.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "temperature_c", F.lit(-50.0)
    )
    with_older = latest_by_key(obs.unionByName(older))
    assert base.exceptAll(with_older).count() == 0 and with_older.exceptAll(base).count() == 0
