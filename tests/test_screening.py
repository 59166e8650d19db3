"""Marts without impossible readings, against the reference SQL on a store that never had them."""

import pytest

from meteospark import runs
from meteospark.plans import jobs, models
from meteospark.plans.reference_sql import reference_sql
from test_models_reference import assert_same_rows, duck, duck_rows, spark_rows

IMPOSSIBLE = {
    "temperature_c": "temperature_c < -90 OR temperature_c > 60",
    "humidity_pct": "humidity_pct < 0 OR humidity_pct > 100",
    "precipitation_mm": "precipitation_mm < 0 OR isinf(precipitation_mm)",
    "wind_speed_kmh": "wind_speed_kmh < 0 OR isinf(wind_speed_kmh)",
}


def rows_by_day(con, suffix):
    con.execute(f"CREATE TABLE daily_{suffix} AS {reference_sql('daily_summary')}")
    con.execute(f"CREATE TABLE level_{suffix} AS {reference_sql('severity_all_days')}")


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_distorted_days(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duck(root)
    rows_by_day(con, "before")
    con.execute(f"CREATE TABLE staged AS {reference_sql('staging')}")
    removed = " + ".join(f"coalesce(({c})::INT, 0)" for c in IMPOSSIBLE.values())
    con.execute(f"CREATE TABLE wrong AS SELECT city, country, record_date, sum({removed})::BIGINT AS removed FROM staged GROUP BY ALL HAVING removed > 0")
    con.execute("DROP VIEW observations")
    screened = ", ".join(f"CASE WHEN {c} THEN NULL ELSE {m} END AS {m}" for m, c in IMPOSSIBLE.items())
    con.execute(f"CREATE TABLE observations AS SELECT * REPLACE ({screened}) FROM staged")
    rows_by_day(con, "after")
    same = "{0}.city = w.city AND {0}.country IS NOT DISTINCT FROM w.country AND {0}.record_date = w.record_date"
    joins = " ".join(f"JOIN {t} {a} ON {same.format(a)}" for t, a in [("daily_before", "b"), ("daily_after", "a"), ("level_before", "lb"), ("level_after", "la")])
    columns = "b.avg_temp_c, a.avg_temp_c, b.max_temp_c, a.max_temp_c, lb.severity_level, la.severity_level"
    _, want = duck_rows(con, f"SELECT w.city, w.country, w.record_date, w.removed, {columns} FROM wrong w {joins}")
    assert want
    assert_same_rows(spark_rows(runs.screened_marts(spark, root)), want, False)


def test_what_is_written(spark, small_root, tmp_path):
    work = str(tmp_path)
    jobs.screened_marts(models.stage(runs.latest_by_key(spark, small_root)), work)
    readings = spark.read.parquet(f"{work}/quarantined_readings")
    assert readings.count() and {"city", "recorded_at", "column", "value"} <= set(readings.columns)
    for mart in jobs.MART_KEYS:
        assert spark.read.parquet(f"{work}/{mart}").count()
