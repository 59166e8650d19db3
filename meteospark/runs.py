"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

These are the entry points a scheduler or a notebook calls.  Each reads the tables
it needs with declared schemas and returns a DataFrame; jobs that write stores do
so under a fresh folder of ``spark.checkpoint.dir`` (see ``session``) and return
what they wrote.  The DataFrame-level building blocks live in ``plans``,
``operators`` and ``sources``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.operators import audit as A
from meteospark.operators import quality as Q
from meteospark.operators import store as ST
from meteospark.operators.dedup import latest_by_key as dedup
from meteospark.operators.publication import Publication
from meteospark.operators.writers import writing
from meteospark.plans import coverage, jobs, models, reports
from meteospark.plans.renames import PLACES, names_with_outer_spaces
from meteospark.plans.renames import rename_places as rename
from meteospark.session import new_work_dir
from meteospark.sources import files
from meteospark.sources import payloads as P
from meteospark.sources import requests as RQ
from meteospark.sources.http import fetch_payloads
from meteospark.sources.schemas import API_PAYLOADS, AUDIT_COLUMNS, OBSERVATION_COLUMNS, OBSERVATIONS
from meteospark.sources.tables import read_table

DEFAULT_AS_OF_DATE = dt.date(2024, 8, 1)
DEFAULT_AS_OF_TS = dt.datetime(2024, 8, 1, 6, 30, 0)
# When all responses of that day's run have arrived.
DEFAULT_REFRESH_TS = dt.datetime(2024, 8, 1, 12, 0, 0)
DEFAULT_TEST_FROM = dt.date(2024, 7, 18)
DEFAULT_BACKFILL = (dt.date(2024, 5, 1), dt.date(2024, 7, 31))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_summary(models.stage(_observations(spark, root)))


# --- models ------------------------------------------------------------------------


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every (city, recorded_at) in the analytic store."""
    return dedup(_observations(spark, root))


def staging(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, labelled hourly rows."""
    return models.stage(_observations(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather summary per city."""
    return _daily(spark, root)


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """ISO-week trends per city."""
    return models.weekly_trends(_daily(spark, root))


def city_profile(spark: SparkSession, root: str) -> DataFrame:
    """All-time climate profile per city."""
    return models.city_profile(_daily(spark, root))


def extreme_events(spark: SparkSession, root: str) -> DataFrame:
    """Days breaching at least one severe-weather threshold."""
    return models.extreme_events(_daily(spark, root))


def severity_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every day, before the extreme-day filter."""
    return models.severity_all_days(_daily(spark, root))


def severity_null_as_false(spark: SparkSession, root: str) -> DataFrame:
    """Extreme days when a missing value counts as not breaching."""
    return models.severity_null_as_false(_daily(spark, root))


# --- reports ---------------------------------------------------------------------


def code_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows and cities per weather code, with its label."""
    return reports.code_label_counts(staging(spark, root))


def condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """First 20 (city, label) hourly counts by city, then count descending."""
    return reports.condition_counts(models.stage(reports.first_cities(_observations(spark, root))))


def latest_days(spark: SparkSession, root: str) -> DataFrame:
    """First 10 daily rows by city, newest date first."""
    first = reports.first_days(_observations(spark, root))
    return reports.latest_days(models.daily_summary(models.stage(first)))


def check_freshness(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    """Age of the newest ingest time in the analytic store at ``as_of``."""
    return Q.freshness(_observations(spark, root), as_of)


def version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per city: stored hours with several versions and exact repeats."""
    return reports.version_stats(_observations(spark, root))


def store_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose first audit value differs from the newest analytic version."""
    return reports.store_divergence(read_table(spark, root, "audit_rows"), dedup(_observations(spark, root)))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a city's temperature, humidity or wind was far from its previous four weeks."""
    return reports.unusual_days(_daily(spark, root))


def incomplete_days(spark: SparkSession, root: str) -> DataFrame:
    """City-days with fewer than 24 hourly records."""
    return reports.incomplete_days(_daily(spark, root))


def city_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose stored rows disagree on country or position."""
    return reports.city_identity_conflicts(_observations(spark, root), read_table(spark, root, "locations"))


def severity_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Extreme days per city and level, with the days each flag fired."""
    return reports.severity_level_counts(extreme_events(spark, root))


def extreme_spells(spark: SparkSession, root: str) -> DataFrame:
    """Heatwaves and other runs of extreme days, with their length."""
    return reports.extreme_spells(severity_all_days(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of stored forecasts by lead time."""
    observations = _observations(spark, root)
    return reports.forecast_accuracy(observations, dedup(observations))


def store_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours that the analytic store lacks, per place and month."""
    return coverage.store_gaps(_observations(spark, root), read_table(spark, root, "locations"))


def gap_requests(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """One request per month and active place with missing hours, for the days that enclose them."""
    _, analytic = _stores(spark, root, store_dir or new_work_dir(spark, "gap_requests"))
    gaps = coverage.store_gaps(analytic.read(), _places(spark, root, store_dir))
    return gaps.where("active").drop("active").withColumn("timezone", F.lit(RQ.DEFAULT_TIMEZONE))


def payload_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What each response of the run adds to the audit store."""
    path = os.path.join(new_work_dir(spark, "payload_coverage"), "batch")
    _parsed(spark, root).write.parquet(path)
    return coverage.payload_coverage(read_table(spark, root, "api_payloads"), spark.read.parquet(path), read_table(spark, root, "audit_rows"))


def repeated_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses fetched more than once with identical bodies."""
    return reports.repeated_responses(read_table(spark, root, "api_payloads"))


def approx_dominant_weather(spark: SparkSession, root: str) -> DataFrame:
    """Dominant condition per city-day from a frequent-items sketch."""
    return reports.approx_dominant_weather(staging(spark, root))


def layer_validation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and date ranges per city in the audit store, raw store and daily mart."""
    return reports.layer_validation(read_table(spark, root, "audit_rows"), _observations(spark, root), _daily(spark, root))


# --- requests and payloads --------------------------------------------------------


def location_list(spark: SparkSession, root: str) -> DataFrame:
    """Configured places to fetch."""
    return RQ.location_list(read_table(spark, root, "locations"))


def plan_requests(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """One rolling-window request per active place."""
    return RQ.plan_requests(read_table(spark, root, "locations"), as_of)


def backfill_requests(spark: SparkSession, root: str, start: dt.date = DEFAULT_BACKFILL[0], end: dt.date = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Per-month backfill requests per active place."""
    return RQ.backfill_requests(read_table(spark, root, "locations"), start, end)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return P.classify(
        read_table(spark, root, "api_payloads"),
        read_table(spark, root, "locations"),
        spark.sparkContext.defaultParallelism,
    )


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_payloads(_classified(spark, root))


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of every accepted response."""
    return _parsed(spark, root)


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Refused responses with their reason, written to a quarantine folder."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "payloads")
    P.quarantine_rows(_classified(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("payload_id", "location_id", "reason", "http_status", "error")


def conform_audit(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows that fit the audit schema."""
    return A.conform_audit(_parsed(spark, root))


def audit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows the audit schema refuses, with reason and column."""
    return A.audit_rejects(_parsed(spark, root))


def configuration(spark: SparkSession, store_dir: str) -> Publication:
    """Corrected configurations, published beside the stores in ``store_dir``."""
    return Publication(spark, os.path.join(store_dir, "configuration"))


def _places(spark: SparkSession, root: str, store_dir: str | None) -> DataFrame:
    """The configured places, as last corrected in ``store_dir``."""
    corrected = configuration(spark, store_dir) if store_dir else None
    return corrected.read(PLACES) if corrected and corrected.current() else read_table(spark, root, "locations")


def published_marts(spark: SparkSession, store_dir: str) -> Publication:
    """The marts that refreshes publish beside the stores in ``store_dir``."""
    return Publication(spark, os.path.join(store_dir, "marts"))


# --- stores and jobs --------------------------------------------------------------


def _stores(spark: SparkSession, root: str, work: str) -> tuple[ST.Store, ST.Store]:
    audit = ST.audit_store(spark, os.path.join(work, "audit_store"), read_table(spark, root, "audit_rows"))
    analytic = ST.analytic_store(spark, os.path.join(work, "analytic_store"), _observations(spark, root))
    return audit, analytic


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """New audit rows of the run's batch, appended to the audit store."""
    work = new_work_dir(spark, "insert_if_absent")
    audit, _ = _stores(spark, root, work)
    existing = audit.read()
    # The conformed batch is written once, so the payloads are parsed once.
    batch_path = os.path.join(work, "conformed_batch")
    A.conform_audit(_parsed(spark, root)).write.mode("overwrite").parquet(batch_path)
    conformed = spark.read.parquet(batch_path)
    path = os.path.join(work, "new_rows")
    with writing(spark, audit.ensure().path) as turn:
        rows = A.insert_if_absent(existing, conformed, turn.highest_id, A.time_range(conformed))
        rows.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        audit.append(written)
    return written.select(*AUDIT_COLUMNS)


def append_observations(spark: SparkSession, root: str) -> DataFrame:
    """The analytic store after appending the run's parsed batch."""
    work = new_work_dir(spark, "append_observations")
    _, analytic = _stores(spark, root, work)
    return ST.append_observations(analytic, _parsed(spark, root))


def restore_analytic_from_audit(spark: SparkSession, root: str) -> DataFrame:
    """An analytic store rebuilt from the audit store, in month folders."""
    work = new_work_dir(spark, "restore")
    store = ST.analytic_store(spark, os.path.join(work, "analytic_store")).ensure()
    store.append(ST.restore_from_audit(read_table(spark, root, "audit_rows")))
    return store.read()


def ingest_run(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Per-place report of one ingest run into both stores.

    ``store_dir`` holds the stores from one run to the next; without it they are new.
    """
    work = new_work_dir(spark, "ingest_run")
    audit, analytic = _stores(spark, root, store_dir or work)
    return jobs.ingest_run(
        read_table(spark, root, "api_payloads"), _places(spark, root, store_dir),
        audit, analytic, os.path.join(work, "run1"),
    )


def ingest_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The audit store after ingesting the same batch twice."""
    work = new_work_dir(spark, "ingest_rerun")
    audit, analytic = _stores(spark, root, work)
    payloads = read_table(spark, root, "api_payloads")
    locations = read_table(spark, root, "locations")
    jobs.ingest_run(payloads, locations, audit, analytic, os.path.join(work, "run1"))
    jobs.ingest_run(payloads, locations, audit, analytic, os.path.join(work, "run2"))
    return audit.read().select(*AUDIT_COLUMNS)


def transform_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish staging and the marts; rows per published model."""
    work = new_work_dir(spark, "transform_run")
    return jobs.transform_report(jobs.publish_models(_observations(spark, root), work))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 22 declared checks over freshly published models."""
    work = new_work_dir(spark, "check_suite")
    return jobs.check_suite(jobs.publish_models(_observations(spark, root), work, store_staged=True))


def daily_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_REFRESH_TS, store_dir: str | None = None) -> DataFrame:
    """Ingest, transform and check: the check report with the freshness row.

    ``store_dir`` holds the stores from one run to the next; without it they are new.  There,
    ``published_marts`` finds the marts as well, those of the newest whole refresh.
    """
    work = new_work_dir(spark, "daily_refresh")
    audit, analytic = _stores(spark, root, store_dir or work)
    return jobs.daily_refresh(
        read_table(spark, root, "api_payloads"), _places(spark, root, store_dir),
        audit, analytic, as_of, work, published_marts(spark, store_dir or work),
    )


def publish_refresh(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild and publish the marts after the run's batch; per mart, what changed for readers."""
    work = new_work_dir(spark, "publish_refresh")
    _, analytic = _stores(spark, root, work)
    publication = published_marts(spark, store_dir or work)
    before = jobs.publish_refresh(_observations(spark, root), publication)
    path = os.path.join(work, "batch")
    _parsed(spark, root).write.parquet(path)
    ST.append_observations(analytic, spark.read.parquet(path))
    return jobs.refresh_report(before, jobs.publish_refresh(analytic.read(), publication))


def next_day_temperature(spark: SparkSession, root: str, test_from: dt.date = DEFAULT_TEST_FROM) -> DataFrame:
    """Predicted and actual mean temperature per city and day from ``test_from`` on."""
    from meteospark.plans.forecast import next_day_temperature as predicted

    return predicted(_daily(spark, root), test_from, new_work_dir(spark, "next_day_temperature"))


def features_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Features of each city and day as known when the day began, written for reuse."""
    from meteospark.plans.features import features_as_known as known

    versions = _observations(spark, root).unionByName(ST.restore_from_audit(read_table(spark, root, "audit_rows")).select(*OBSERVATION_COLUMNS))
    path = os.path.join(new_work_dir(spark, "features_as_known"), "features")
    known(versions, _daily(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def screened_marts(spark: SparkSession, root: str) -> DataFrame:
    """Marts without physically impossible readings; one row per day that these had distorted."""
    return jobs.screened_marts(staging(spark, root), new_work_dir(spark, "screened_marts"))


def compaction(spark: SparkSession, root: str) -> DataFrame:
    """The analytic store after month-by-month compaction.

    The stored table is first loaded into a month-partitioned store folder, which the
    compaction then rewrites in place.
    """
    work = new_work_dir(spark, "compaction")
    store = ST.analytic_store(spark, os.path.join(work, "analytic_store")).ensure()
    store.append(_observations(spark, root))
    return ST.compact(store, os.path.join(work, "compaction_copies"))


def compact_months(spark: SparkSession, root: str, months: list[int] | None = None, store_dir: str | None = None) -> DataFrame:
    """Rows per month before and after merging superseded versions in the chosen months.

    ``store_dir`` holds an analytic store from earlier runs; without it, or while it is
    empty, the stored table is loaded into it first.
    """
    folder = store_dir or new_work_dir(spark, "compact_months")
    store = ST.analytic_store(spark, os.path.join(folder, "analytic_store")).ensure()
    work = os.path.join(folder, "compaction_copies")
    if not files.children(spark, store.path) and not files.children(spark, work):
        store.append(_observations(spark, root))
    return ST.compact_months(store, work, months)


def rename_places(spark: SparkSession, root: str, renames: DataFrame | None = None, store_dir: str | None = None) -> DataFrame:
    """Correct city names in the configuration and both stores; one row per old name.

    ``renames`` has ``old_city`` and ``new_city``; by default, configured names lose the spaces
    at their ends.  ``store_dir`` holds the stores from one run to the next; later runs there
    use the corrected configuration.  Without it the stores are new.
    """
    folder = store_dir or new_work_dir(spark, "rename_places")
    audit, analytic = (store.take_in_base() for store in _stores(spark, root, folder))
    places = _places(spark, root, folder)
    wanted = names_with_outer_spaces(places) if renames is None else renames
    return rename(wanted, places, audit, analytic, configuration(spark, folder), os.path.join(folder, "renames"))


def fetch_run(
    spark: SparkSession,
    root: str,
    url: str,
    as_of: dt.date = DEFAULT_AS_OF_DATE,
    store_dir: str | None = None,
    requests: DataFrame | None = None,
    transport=None,
    pause_s: float = 1.0,
) -> DataFrame:
    """Plan, fetch, store and load one run's responses; report per request.

    ``requests`` replaces the planned ones, for example with a backfill.  ``store_dir`` holds
    the stores from one run to the next; without it they are new.
    """
    work = new_work_dir(spark, "fetch_run")
    audit, analytic = _stores(spark, root, store_dir or work)
    planned = plan_requests(spark, root, as_of) if requests is None else requests
    return jobs.fetch_run(planned, url, _places(spark, root, store_dir), audit, analytic, work, transport, pause_s=pause_s)


def backfill_gaps(
    spark: SparkSession, root: str, url: str, store_dir: str | None = None, requests: DataFrame | None = None, transport=None, pause_s: float = 1.0
) -> DataFrame:
    """Request and load the hours that the analytic store lacks; report what was filled.

    ``requests`` replaces those of ``gap_requests``.  ``store_dir`` holds the stores from one
    run to the next; without it they are new.
    """
    work = new_work_dir(spark, "backfill_gaps")
    audit, analytic = _stores(spark, root, store_dir or work)
    planned = gap_requests(spark, root, store_dir) if requests is None else requests
    return jobs.fill_gaps(planned, url, _places(spark, root, store_dir), audit, analytic, work, transport, pause_s=pause_s)


def ingest_with_retries(
    spark: SparkSession,
    root: str,
    url: str,
    as_of: dt.date = DEFAULT_AS_OF_DATE,
    retries: int = 2,
    store_dir: str | None = None,
    fetch=None,
    pause_s: float = 180.0,
) -> DataFrame:
    """The day's ingest, in which refused requests are sent again; one row per attempt.

    ``fetch`` takes requests and the attempt's number and returns responses; by default the
    service at ``url`` is asked.
    """
    work = new_work_dir(spark, "ingest_with_retries")
    audit, analytic = _stores(spark, root, store_dir or work)
    locations = _places(spark, root, store_dir)

    def ask(requests: DataFrame, attempt: int) -> DataFrame:
        # Ids of different attempts lie far apart.
        return fetch_payloads(requests, url, first_payload_id=attempt << 44)

    return jobs.ingest_with_retries(plan_requests(spark, root, as_of), fetch or ask, locations, audit, analytic, work, retries, pause_s)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart after the run's batch, recomputing only the touched months."""
    work = new_work_dir(spark, "incremental_refresh")
    _, analytic = _stores(spark, root, work)
    daily_path = os.path.join(work, jobs.DAILY_TABLE)
    jobs.build_daily_mart(_observations(spark, root), daily_path)
    # Written once: the append samples its input before it writes, and the months are read from it.
    batch_path = os.path.join(work, "batch")
    _parsed(spark, root).select(*OBSERVATION_COLUMNS).write.parquet(batch_path)
    return jobs.incremental_refresh(analytic.ensure(), spark.read.parquet(batch_path), daily_path)


# --- streaming --------------------------------------------------------------------
# Each run takes up all rows that have arrived since the last one in one micro-batch: history
# is then read once, and no ingest day is cut in two.


def _live_observations(spark: SparkSession, root: str, name: str):
    from meteospark.streaming.live import LiveObservations, stream_table

    live = LiveObservations(spark, new_work_dir(spark, name))
    live.run(stream_table(spark, root, "observations", OBSERVATIONS))
    return live


def stream_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every city-hour, maintained while observation rows stream in."""
    return _live_observations(spark, root, "stream_latest").latest_view()


def stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary kept current while observation rows stream in."""
    return _live_observations(spark, root, "stream_daily").daily_view()


def stream_extreme_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Extreme-weather day alerts raised and revised while observations stream in."""
    return _live_observations(spark, root, "stream_alerts").alerts_view()


def stream_extreme_alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that each ingest day raised, revised or withdrew while observations stream in."""
    from meteospark.streaming.live import AlertChangeLog, stream_table

    log = AlertChangeLog(spark, new_work_dir(spark, "stream_alert_changes"))
    log.run(stream_table(spark, root, "observations", OBSERVATIONS))
    return log.view()


def stream_city_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per city newest ingest time, newest hour and row count, kept current from a stream."""
    from meteospark.streaming.live import LiveCityFreshness, stream_table

    live = LiveCityFreshness(spark, new_work_dir(spark, "stream_freshness"))
    live.run(stream_table(spark, root, "observations", OBSERVATIONS))
    return live.view()


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows a streaming ingest of the run's responses adds to the audit store."""
    from meteospark.streaming.live import LiveIngest, stream_table

    work = new_work_dir(spark, "stream_ingest")
    audit, analytic = _stores(spark, root, work)
    live = LiveIngest(spark, read_table(spark, root, "locations"), audit, analytic, work)
    live.run(stream_table(spark, root, "api_payloads", API_PAYLOADS))
    return live.inserted_view()
