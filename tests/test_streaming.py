"""Streaming jobs give the batch result whatever the arrival order and micro-batch split."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from meteospark.operators.dedup import latest_by_key
from meteospark.operators.store import analytic_store, audit_store
from meteospark.plans import models
from meteospark.session import new_work_dir
from meteospark.sources.schemas import  OBSERVATIONS
from meteospark.sources.tables import read_table
from meteospark.streaming.live import LiveCityFreshness, LiveIngest, LiveObservations, stream_table


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def split_into_files(df, folder: str, pieces: int, order_col):
    """Write ``df`` as ``pieces`` files whose names order them by ``order_col`` buckets."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("_piece", order_col)
    for i in range(pieces):
        part = bucketed.where(F.col("_piece") == i).drop("_piece")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i:03d}"))
        # One file per arrival, named in arrival order.
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i:03d}")) if f.endswith(".parquet")]
        for f in src:
            os.rename(os.path.join(folder, f"tmp{i:03d}", f), os.path.join(folder, f"{i:03d}-{f}"))
    return folder


@pytest.fixture(scope="module")
def obs(spark, odd_root):
    return read_table(spark, odd_root, "observations").cache()


@pytest.fixture(scope="module")
def shuffled_stream_root(spark, obs):
    """The observations in 5 files, in an order unrelated to ingest time."""
    root = new_work_dir(spark, "stream-input")
    piece = (F.abs(F.hash("city", "recorded_at", "ingested_at", "temperature_c")) % 5).cast("int")
    split_into_files(obs, os.path.join(root, "observations"), 5, piece)
    return root


@pytest.fixture(scope="module")
def live(spark, shuffled_stream_root):
    job = LiveObservations(spark, new_work_dir(spark, "live-test"))
    job.run(stream_table(spark, shuffled_stream_root, "observations", OBSERVATIONS, max_files_per_trigger=1))
    return job


def test_latest_matches_batch(live, obs):
    assert rows(live.latest_view()) == rows(latest_by_key(obs))


def test_daily_matches_batch(live, obs):
    assert rows(live.daily_view()) == rows(models.daily_summary(models.stage(obs)))


def test_alerts_match_batch(live, obs):
    assert rows(live.alerts_view()) == rows(models.extreme_events(models.daily_summary(models.stage(obs))))


def test_alert_is_withdrawn_when_day_is_revised(spark):
    # Invented rows: a hot hour first, then a newer, cooler version of the same hour.
    hot = [("Zeta", "Testland", 0.0, 0.0, dt.datetime(2024, 7, 1, 12), 40.0, 50.0, 0.0, 5.0, 0,
            dt.datetime(2024, 7, 1, 6))]
    cool = [("Zeta", "Testland", 0.0, 0.0, dt.datetime(2024, 7, 1, 12), 20.0, 50.0, 0.0, 5.0, 0,
             dt.datetime(2024, 7, 2, 6))]
    root = new_work_dir(spark, "revision-input")
    folder = os.path.join(root, "observations")
    work = new_work_dir(spark, "revision-live")
    split_into_files(spark.createDataFrame(hot, OBSERVATIONS), folder, 1, F.lit(0))
    job = LiveObservations(spark, work)
    job.run(stream_table(spark, root, "observations", OBSERVATIONS))
    assert [r.severity_level for r in job.alerts_view().collect()] == ["Advisory"]
    # The newer version arrives later; the same job resumes from its checkpoint.
    later = os.path.join(root, "later")
    split_into_files(spark.createDataFrame(cool, OBSERVATIONS), later, 1, F.lit(0))
    for f in os.listdir(later):
        if f.endswith(".parquet"):
            os.rename(os.path.join(later, f), os.path.join(folder, "999-" + f))
    job = LiveObservations(spark, work)
    job.run(stream_table(spark, root, "observations", OBSERVATIONS))
    assert job.alerts_view().count() == 0
    assert [r.temperature_c for r in job.latest_view().collect()] == [20.0]


def test_restart_resumes_without_loss(spark, shuffled_stream_root, obs):
    work = new_work_dir(spark, "restart-live")
    stream = stream_table(spark, shuffled_stream_root, "observations", OBSERVATIONS, max_files_per_trigger=2)
    LiveObservations(spark, work).run(stream)
    # A second start with the same checkpoint finds nothing new and changes nothing.
    again = LiveObservations(spark, work)
    again.run(stream)
    assert rows(again.latest_view()) == rows(latest_by_key(obs))


def test_views_shuffle_only_months_with_several_batches(spark, shuffled_stream_root, obs):
    job = LiveObservations(spark, new_work_dir(spark, "single-live"))
    job.run(stream_table(spark, shuffled_stream_root, "observations", OBSERVATIONS))
    latest, alerts = job.latest_view(), job.alerts_view()
    for view in (latest, alerts):
        assert "Exchange" not in view._jdf.queryExecution().executedPlan().toString()
    assert rows(latest) == rows(latest_by_key(obs))
    assert rows(alerts) == rows(models.extreme_events(models.daily_summary(models.stage(obs))))
    # One more hour, made up, in a month of its own and one in a month that is there already.
    more = obs.where("city is not null and recorded_at is not null").limit(1)
    more = more.withColumn("ingested_at", F.expr("ingested_at + interval 900 days"))
    more = more.unionByName(more.withColumn("recorded_at", F.expr("recorded_at + interval 4000 days")))
    more = spark.createDataFrame(more.collect(), OBSERVATIONS)
    job.process(more, 1)
    assert rows(job.latest_view()) == rows(latest_by_key(obs.unionByName(more)))
    assert rows(job.daily_view()) == rows(models.daily_summary(models.stage(obs.unionByName(more))))


def test_city_freshness(spark, shuffled_stream_root, obs):
    job = LiveCityFreshness(spark, new_work_dir(spark, "fresh-live"))
    job.run(stream_table(spark, shuffled_stream_root, "observations", OBSERVATIONS, max_files_per_trigger=1))
    want = obs.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.max("ingested_at").alias("newest_ingested_at"),
        F.max("recorded_at").alias("newest_recorded_at"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    assert rows(job.view()) == rows(want)


def test_replayed_ingest_batch_appends_nothing_twice(spark, small_root):
    payloads = read_table(spark, small_root, "api_payloads")
    locations = read_table(spark, small_root, "locations")
    work = new_work_dir(spark, "ingest-replay")
    audit = audit_store(spark, os.path.join(work, "audit"), read_table(spark, small_root, "audit_rows"))
    analytic = analytic_store(spark, os.path.join(work, "analytic"))
    job = LiveIngest(spark, locations, audit, analytic, work)
    job.process(payloads, 0)
    once = (analytic.read().count(), audit.read().count())
    job.process(payloads, 0)  # the same micro-batch delivered again after a failure
    assert (analytic.read().count(), audit.read().count()) == once
