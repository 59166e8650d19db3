"""Hand-worked expected values for the marts on a tiny invented place.

The rows exercise a stale version, a mean on an exact rounding tie (22.125), a tie
between labels, an unmapped code, the ISO-year boundary, five flags on one day, a
missing week and a NULL humidity that voids the severity score.
"""

from __future__ import annotations

import datetime as dt

import pytest

from meteospark.plans import models
from meteospark.sources.schemas import OBSERVATIONS

D = dt.datetime
NEW = D(2025, 1, 15, 6, 0)

# (recorded_at, temperature, humidity, precipitation, wind, code, ingested_at)
ROWS = [
    (D(2024, 12, 28, 0), 99.0, 60.0, 5.0, 10.0, 95, D(2025, 1, 14, 6, 0)),  # stale version
    (D(2024, 12, 28, 0), 22.0, 60.0, 0.0, 10.0, 0, NEW),
    (D(2024, 12, 28, 1), 22.1, 60.0, 0.0, 10.0, 0, NEW),
    (D(2024, 12, 28, 2), 22.2, 60.0, 0.0, 10.0, 1, NEW),
    (D(2024, 12, 28, 3), 22.2, 60.0, 0.0, 10.0, 1, NEW),
    (D(2024, 12, 29, 0), 35.0, 85.0, 20.0, 40.0, 85, NEW),
    (D(2024, 12, 30, 0), 9.0, 50.0, 0.0, 5.0, 2, NEW),
    (D(2024, 12, 30, 1), 37.0, 50.0, 0.0, 5.0, 2, NEW),
    (D(2024, 12, 31, 0), 30.0, 90.0, 50.5, 41.0, 95, NEW),
    (D(2025, 1, 13, 0), 20.0, 70.0, 20.1, 10.0, 61, NEW),
    (D(2025, 1, 14, 0), 33.0, None, 60.0, 10.0, 95, NEW),
]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [("Alpha", "Testland", 0.0, 0.0, r[0], *r[1:6], r[6]) for r in ROWS]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    return models.daily_summary(models.stage(obs)).cache()


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_daily(daily):
    d = by(daily, "record_date")
    day = d[dt.date(2024, 12, 28)]
    assert day.avg_temp_c == 22.12  # 22.125 rounds half to even
    assert day.dominant_weather == "Clear Sky"  # 2 against 2, alphabetical
    assert day.hourly_records_count == 4
    assert day.heat_index_approx == 23.38
    assert day.day_of_week == 6
    sunday = d[dt.date(2024, 12, 29)]
    assert (sunday.day_of_week, sunday.dominant_weather, sunday.heat_index_approx) == (7, "Unknown", 46.71)
    assert d[dt.date(2024, 12, 30)].avg_temp_c == 23.0
    assert d[dt.date(2024, 12, 31)].heat_index_approx == 38.56
    assert d[dt.date(2025, 1, 13)].heat_index_approx == 21.39
    assert d[dt.date(2025, 1, 14)].heat_index_approx is None


def test_severity(daily):
    ext = by(models.extreme_events(daily), "record_date")
    assert sorted(ext) == [dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 13)]
    assert (ext[dt.date(2024, 12, 30)].severity_score, ext[dt.date(2024, 12, 30)].severity_level) == (2, "Watch")
    assert (ext[dt.date(2024, 12, 31)].severity_score, ext[dt.date(2024, 12, 31)].severity_level) == (5, "Warning")
    assert ext[dt.date(2025, 1, 13)].severity_level == "Advisory"
    every = by(models.severity_all_days(daily), "record_date")
    assert every[dt.date(2024, 12, 28)].severity_level == "Normal"
    assert every[dt.date(2025, 1, 14)].severity_score is None
    assert every[dt.date(2025, 1, 14)].flags_known == 6
    lenient = by(models.severity_null_as_false(daily), "record_date")
    assert lenient[dt.date(2025, 1, 14)].severity_score == 3  # heavy + extreme rain + storm


def test_weekly(daily):
    w = by(models.weekly_trends(daily), "week_start_date")
    first, second, third = w[dt.date(2024, 12, 23)], w[dt.date(2024, 12, 30)], w[dt.date(2025, 1, 13)]
    assert (first.iso_year, first.iso_week, first.avg_temp_c) == (2024, 52, 28.56)
    assert (first.wow_temp_delta_c, first.rolling_4w_avg_temp_c) == (None, 28.56)
    assert (second.iso_year, second.iso_week, second.avg_temp_c) == (2025, 1, 26.5)
    assert (second.wow_temp_delta_c, second.wow_precipitation_delta_mm) == (-2.06, 30.5)
    assert second.rolling_4w_avg_temp_c == 27.53
    assert second.dominant_weather == "Partly Cloudy"
    assert (third.iso_week, third.total_precipitation_mm, third.rainy_days) == (3, 80.1, 2)
    assert (third.wow_temp_delta_c, third.wow_precipitation_delta_mm) == (0.0, 29.6)
    assert third.rolling_4w_avg_temp_c == 27.19


def test_profile(daily):
    (p,) = models.city_profile(daily).collect()
    assert p.total_days_observed == 6
    assert p.overall_avg_temp_c == 27.19
    assert p.temp_range_c == 28.0
    assert p.overall_avg_humidity_pct == 71.0
    assert p.avg_daily_precipitation_mm == 25.1
    assert (p.rainy_days_count, p.rainy_days_pct) == (4, 66.7)
    assert p.overall_avg_wind_speed_kmh == 19.33
    assert p.most_frequent_weather == "Thunderstorm"
    assert p.avg_heat_index == 30.73


def test_iso_week_of_early_january(spark):
    from pyspark.sql import functions as F

    from meteospark.functions.weather import iso_week_parts

    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    row = df.select(*[c.alias(n) for n, c in iso_week_parts(F.col("d")).items()]).first()
    assert (row.iso_year, row.iso_week, row.week_start_date) == (2020, 53, dt.date(2020, 12, 28))


def test_unknown_codes(spark):
    from meteospark.functions.weather import describe_code

    codes = [-1, 4, 44, 46, 47, 49, 50, 68, 70, 78, 79, 83, 85, 86, 94, 100, None]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    assert {r[0] for r in df.select(describe_code("c")).collect()} == {"Unknown"}
    known = {0: "Clear Sky", 3: "Partly Cloudy", 45: "Foggy", 48: "Foggy", 51: "Drizzle / Rain",
             67: "Drizzle / Rain", 71: "Snow", 77: "Snow", 80: "Rain Showers", 82: "Rain Showers",
             95: "Thunderstorm", 99: "Thunderstorm"}
    df = spark.createDataFrame([(c,) for c in known], "c int")
    got = {r[0]: r[1] for r in df.select("c", describe_code("c")).collect()}
    assert got == known


def test_rolling_mean_covers_four_rows(spark):
    # Invented rows: one reading on the Monday of five consecutive weeks.
    temps = [10.0, 20.0, 30.0, 40.0, 50.0]
    rows = [
        ("Beta", "Testland", 0.0, 0.0, dt.datetime(2024, 7, 1) + dt.timedelta(weeks=i), t, 50.0, 0.0, 5.0, 0, NEW)
        for i, t in enumerate(temps)
    ]
    weekly = models.weekly_trends(models.daily_summary(models.stage(spark.createDataFrame(rows, OBSERVATIONS))))
    got = [r.rolling_4w_avg_temp_c for r in weekly.orderBy("week_start_date").collect()]
    assert got == [10.0, 15.0, 20.0, 25.0, 35.0]  # the fifth leaves out the first week
