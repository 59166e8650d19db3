"""Next-day temperatures: better than the day before, and blind to later days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from meteospark import runs
from meteospark.plans.forecast import next_day_temperature

TEST_FROM = dt.date(2024, 7, 18)


def test_predictions(spark, mid_root, tmp_path):
    daily = runs.daily_summary(spark, mid_root).cache()
    found = {(r.city, r.country, r.record_date): r for r in next_day_temperature(daily, TEST_FROM, str(tmp_path / "a")).collect()}
    by_day = {(r.city, r.country, r.record_date): r.avg_temp_c for r in daily.collect()}
    expected = {k for k, t in by_day.items() if k[2] >= TEST_FROM and t is not None and by_day.get((*k[:2], k[2] - dt.timedelta(days=1))) is not None}
    assert set(found) == expected
    errors = [(abs(r.predicted_temp_c - r.actual_temp_c), abs(r.baseline_temp_c - r.actual_temp_c)) for r in found.values()]
    assert sum(e for e, _ in errors) <= 0.9 * sum(e for _, e in errors)
    assert PipelineModel.load(str(tmp_path / "a" / "model")).stages

    # Other values from a day on leave the predictions up to that day as they were.
    changed = dt.date(2024, 7, 25)
    other = daily.withColumn("avg_temp_c", F.when(F.col("record_date") >= F.lit(changed), F.col("avg_temp_c") * 3).otherwise(F.col("avg_temp_c")))
    again = next_day_temperature(other, TEST_FROM, str(tmp_path / "b")).collect()
    same = [(r.city, r.country, r.record_date) for r in again if r.record_date <= changed]
    assert same and all(r.predicted_temp_c == found[r.city, r.country, r.record_date].predicted_temp_c for r in again if r.record_date <= changed)


def test_few_days(spark, tmp_path):
    daily = spark.createDataFrame([("A", "T", dt.date(2024, 7, 17), 20.0, 50.0, 0.0), ("A", "T", dt.date(2024, 7, 18), 22.0, None, None)],
                                  "city string, country string, record_date date, avg_temp_c double, avg_humidity_pct double, total_precipitation_mm double")
    assert [r.predicted_temp_c for r in next_day_temperature(daily, TEST_FROM, str(tmp_path / "a")).collect()] == [20.0]
    assert next_day_temperature(daily.limit(0), TEST_FROM, str(tmp_path / "b")).collect() == []
