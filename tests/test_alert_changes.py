"""The log of alert changes against alerts worked out anew after each ingest day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteospark import runs
from meteospark.functions.severity import DEFAULT_RULES
from meteospark.plans import models
from meteospark.sources.schemas import OBSERVATIONS
from meteospark.sources.tables import read_table
from meteospark.streaming.live import AlertChangeLog, LiveCityFreshness

FLAGS = [r.name for r in DEFAULT_RULES]


def alerts(observations) -> dict:
    found = models.extreme_events(models.daily_summary(models.stage(observations)))
    return {(r.city, r.country, r.record_date): tuple(r[f] for f in FLAGS) for r in found.collect()}


def test_log_leads_to_the_alerts_of_each_day(spark, odd_root, tmp_path):
    observations = read_table(spark, odd_root, "observations").where(F.col("recorded_at") >= F.lit("2024-07-10").cast("timestamp_ntz")).cache()
    source, day = str(tmp_path / "rows"), F.to_date("ingested_at")
    log = AlertChangeLog(spark, str(tmp_path / "work"))
    dates = [r[0] for r in observations.select(day).distinct().orderBy(day).collect()]
    ends = [dates[len(dates) // 3], dates[len(dates) // 2], dates[-1]]
    before = dt.date(2000, 1, 1)
    for end in ends:
        # Each run takes up the stream where the last one stopped.
        observations.where((day > F.lit(before)) & (day <= F.lit(end))).write.mode("append").parquet(source)
        log.run(spark.readStream.schema(OBSERVATIONS).parquet(source))
        before = end
    changes = sorted(log.view().collect(), key=lambda r: r.batch_date)
    assert len({(r.batch_date, r.city, r.country, r.record_date) for r in changes}) == len(changes) > 0
    for end in [*ends, dates[-2]]:
        state = {}
        for r in changes:
            if r.batch_date <= end:
                key = (r.city, r.country, r.record_date)
                assert (r.change == "raised") == (key not in state) == (r.previous_score is None)
                if r.change == "withdrawn":
                    assert r.severity_score is None and state.pop(key)
                else:
                    flags = tuple(r[f] for f in FLAGS)
                    assert state.get(key) != flags and sum(flags) == r.severity_score
                    state[key] = flags
        assert state == alerts(observations.where(day <= F.lit(end)))


def test_an_alert_is_raised_revised_withdrawn_and_raised_again(spark, tmp_path):
    def row(day, temperature, wind=5.0, city="Testville"):
        return (city, "Testland", 1.0, 2.0, dt.datetime(2024, 7, 1, 12), temperature, 50.0, 0.0, wind, 1, dt.datetime(2024, 7, day))

    rows = [row(1, 20.0), row(2, 45.0), row(3, 46.0), row(4, 46.0, 200.0), row(5, 20.0), row(6, 45.0), row(6, 44.0, city=None)]
    source = str(tmp_path / "rows")
    spark.createDataFrame(rows, OBSERVATIONS).write.parquet(source)
    log = AlertChangeLog(spark, str(tmp_path / "work"))
    assert log.view().count() == 0
    log.run(spark.readStream.schema(OBSERVATIONS).parquet(source))
    found = log.view().orderBy("batch_date").collect()
    assert [(r.batch_date.day, r.change) for r in found] == [(2, "raised"), (4, "revised"), (5, "withdrawn"), (6, "raised")]
    log.process(spark.createDataFrame(rows, OBSERVATIONS), 0)  # repeated after a stop
    assert log.view().orderBy("batch_date").collect() == found


def test_freshness_of_nothing(spark, tmp_path):
    live = LiveCityFreshness(spark, str(tmp_path))
    assert live.view().collect() == []


def test_an_ingest_day_in_several_files_gives_one_change(spark, tmp_path):
    def row(hour, wind):
        return ("Testville", "Testland", 1.0, 2.0, dt.datetime(2024, 7, 1, hour), 45.0, 50.0, 0.0, wind, 1, dt.datetime(2024, 7, 2, hour))

    for hour, wind in ((12, 5.0), (13, 200.0)):
        spark.createDataFrame([row(hour, wind)], OBSERVATIONS).coalesce(1).write.mode("append").parquet(str(tmp_path / "observations.parquet"))
    found = runs.stream_extreme_alert_changes(spark, str(tmp_path)).collect()
    assert [(r.batch_date.day, r.change, r.is_high_wind or r.is_storm_day) for r in found] == [(2, "raised", True)]
