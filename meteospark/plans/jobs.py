"""Batch jobs that write: ingest, transform, checks, refresh and incremental refresh.

Every job takes its inputs as DataFrames or stores and a work folder for what it
writes.  Intermediate results that feed several writes are written once and read
back, which both avoids recomputation and cuts lineage so a lost executor only
repeats the step it was running.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions import severity as S
from meteospark.operators import audit as A
from meteospark.operators import quality as Q
from meteospark.operators.publication import Publication, changes
from meteospark.operators.store import PARTITION, Store, with_year_month
from meteospark.operators.writers import writing
from meteospark.plans import coverage, models
from meteospark.sources import payloads as P
from meteospark.sources.http import RETRY_AFTER, Transport, fetch_payloads
from meteospark.sources.requests import with_position
from meteospark.sources.schemas import AUDIT_COLUMNS

REPORT_COLUMNS = [
    "location_id", "city", "payloads", "rejected", "rows_parsed", "audit_inserted",
    "audit_refused", "analytic_appended",
]

# Published model names and how each is materialised.
STAGING_VIEW = "stg_weather"
DAILY_TABLE = "mart_daily_weather_summary"
WEEKLY_TABLE = "mart_weekly_weather_trends"
PROFILE_TABLE = "mart_city_weather_profile"
EXTREME_TABLE = "mart_extreme_weather_events"

MART_KEYS = {
    DAILY_TABLE: ["city", "country", "record_date"],
    WEEKLY_TABLE: ["city", "country", "week_start_date"],
    PROFILE_TABLE: ["city", "country"],
    EXTREME_TABLE: ["city", "country", "record_date"],
}


def _write_read(df: DataFrame, path: str, partition_by: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` (replacing all of ``path``) and return it read back from storage.

    With ``order_by``, files hold ranges of these columns in order, so readers can skip."""
    writer = (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _count_by(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("location_id").agg(F.count(F.lit(1)).alias(name))


def ingest_run(
    payloads: DataFrame,
    locations: DataFrame,
    audit: Store,
    analytic: Store,
    work_dir: str,
    append_analytic: bool = True,
) -> DataFrame:
    """Load one run's responses into both stores; return the per-place report.

    1. Classify payloads; write refused ones to ``work_dir/quarantine`` with reasons.
    2. Parse accepted payloads once into ``work_dir/batch`` (the batch both stores use).
    3. Audit store: conform, pick the first version of each new key, number it above
       the store's largest id, write it to ``work_dir/audit_new`` and append that.
       One run at a time does this; others wait for their turn.
    4. Analytic store: append every parsed row, even those the audit refuses.
    5. Count per place and write the report to ``work_dir/report``.

    Re-running the same batch adds no audit row (new keys only), and appending the
    same versions again leaves the newest-version view unchanged, so a run that
    stopped part way can simply be run again.  ``append_analytic=False`` skips step 4
    for a caller that knows the batch is already in the analytic store.
    """
    audit.ensure()
    analytic.ensure()
    classified = P.classify(payloads, locations).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        P.quarantine_rows(classified).write.mode("overwrite").parquet(os.path.join(work_dir, "quarantine"))
        batch = _write_read(P.parse_payloads(classified), os.path.join(work_dir, "batch"))
        per_payload = classified.select("payload_id", "location_id", "reason")
        per_place = _write_read(
            per_payload.groupBy("location_id").agg(
                F.count(F.lit(1)).alias("payloads"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            ),
            os.path.join(work_dir, "per_place"),
        )
    finally:
        classified.unpersist()

    conformed = A.conform_audit(batch)
    refused = A.audit_rejects(batch)
    with writing(payloads.sparkSession, audit.path) as turn:
        existing = audit.read()
        fresh = A.new_keys(A.first_per_key(conformed), existing, A.time_range(batch))
        highest = A.max_id(existing) if turn.highest_id is None else turn.highest_id
        inserted = _write_read(A.assign_ids(fresh, highest), os.path.join(work_dir, "audit_new"))
        audit.append(inserted.select(*AUDIT_COLUMNS))
        turn.highest_id = max(highest, A.max_id(inserted))
    if append_analytic:
        analytic.append(batch)

    places = locations.select("location_id", "city")
    loc_of_row = batch.select("payload_id", "position", "location_id")
    report = (
        per_place.join(places, "location_id", "left")
        .join(_count_by(batch, "rows_parsed"), "location_id", "left")
        .join(_count_by(inserted.join(loc_of_row, ["payload_id", "position"]), "audit_inserted"), "location_id", "left")
        .join(_count_by(refused.join(loc_of_row, ["payload_id", "position"]), "audit_refused"), "location_id", "left")
        .select(
            "location_id",
            "city",
            F.col("payloads").cast("bigint"),
            F.col("rejected").cast("bigint"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_parsed", "audit_inserted", "audit_refused")],
            F.coalesce("rows_parsed", F.lit(0)).cast("bigint").alias("analytic_appended"),
        )
    )
    return _write_read(report, os.path.join(work_dir, "report"))


def fetch_run(
    requests: DataFrame,
    url: str,
    locations: DataFrame,
    audit: Store,
    analytic: Store,
    work_dir: str,
    transport: Transport | None = None,
    parallelism: int = 4,
    pause_s: float = 1.0,
) -> DataFrame:
    """Fetch planned requests, store every response, load both stores; report per request.

    Responses, failed ones included, are written to ``work_dir/responses`` before anything
    is loaded, so a run that stops later can load them with ``ingest_run`` and needn't ask
    the service again.  Backfill requests work the same way.
    """
    fetched = fetch_payloads(with_position(requests, locations), url, transport, parallelism, pause_s)
    responses = _write_read(fetched, os.path.join(work_dir, "responses"))
    ingest_run(responses, locations, audit, analytic, work_dir)
    spark = requests.sparkSession
    batch, inserted, refused = (spark.read.parquet(os.path.join(work_dir, part)) for part in ("batch", "audit_new", "quarantine"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("payload_id").agg(F.count("*").alias(name))

    return (
        responses.select("payload_id", "location_id", "start_date", "end_date", "http_status")
        .join(locations.select("location_id", "city"), "location_id", "left")
        .join(refused.select("payload_id", "reason"), "payload_id", "left")
        .join(counted(batch, "rows_parsed"), "payload_id", "left")
        .join(counted(A.audit_rejects(batch), "audit_refused"), "payload_id", "left")
        .join(counted(inserted, "audit_inserted"), "payload_id", "left")
        .fillna(0, ["rows_parsed", "audit_refused", "audit_inserted"])
        .select(
            "location_id", "city", "start_date", "end_date", "http_status", "reason", "rows_parsed", "audit_refused", "audit_inserted",
            F.col("rows_parsed").alias("analytic_appended"),
        )
    )


def fill_gaps(
    requests: DataFrame,
    url: str,
    locations: DataFrame,
    audit: Store,
    analytic: Store,
    work_dir: str,
    transport: Transport | None = None,
    parallelism: int = 4,
    pause_s: float = 1.0,
) -> DataFrame:
    """Fetch and load what the analytic store lacks; report per request what was filled.

    ``requests`` are those of ``coverage.gaps_by_month`` for the store as it is.  They and the
    missing hours of each day are written down first, so that after the load the very hours
    that were missing can be looked for.
    """
    missing = _write_read(coverage.missing_hours(analytic.read()), os.path.join(work_dir, "missing_hours"))
    planned = _write_read(requests, os.path.join(work_dir, "requests"))
    fetch_run(planned, url, locations, audit, analytic, work_dir, transport, parallelism, pause_s)
    return _write_read(coverage.filled_gaps(planned, missing, analytic.read()), os.path.join(work_dir, "filled"))


def fetch_with_retries(
    requests: DataFrame,
    fetch: Callable[[DataFrame, int], DataFrame],
    locations: DataFrame,
    work_dir: str,
    retries: int = 2,
    pause_s: float = 180.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Every response to the requests, with its ``attempt`` and the ``reason`` it was refused for.

    ``fetch`` takes requests and the attempt's number, from 1, and returns their responses.
    Those refused are asked for again, up to ``retries`` times, after a pause that doubles
    each time and is at least what the service asked for.  Each attempt's responses are
    written before the next begins.
    """
    spark, key = requests.sparkSession, ["location_id", "start_date", "end_date"]
    pending, paths = requests, []
    for attempt in range(1, retries + 2):
        fetched = _write_read(fetch(pending, attempt), os.path.join(work_dir, "fetched", f"attempt_{attempt}"))
        reasons = P.classify(fetched, locations).select(*fetched.columns, F.lit(attempt).alias("attempt"), "reason")
        paths.append(os.path.join(work_dir, "judged", f"attempt_{attempt}"))
        judged = _write_read(reasons, paths[-1])
        refused = judged.where(F.col("reason").isNotNull())
        failed, wait = refused.agg(F.count("*"), F.max(F.regexp_extract("error", RETRY_AFTER, 1).try_cast("int"))).first()
        if not failed or attempt > retries:
            break
        pending = pending.join(refused.select(*key), key, "left_semi")
        sleep(max(pause_s * 2 ** (attempt - 1), wait or 0))
    return spark.read.parquet(*paths)


def ingest_with_retries(
    requests: DataFrame,
    fetch: Callable[[DataFrame, int], DataFrame],
    locations: DataFrame,
    audit: Store,
    analytic: Store,
    work_dir: str,
    retries: int = 2,
    pause_s: float = 180.0,
) -> DataFrame:
    """Fetch with retries, load what was accepted into both stores; report per attempt."""
    responses = fetch_with_retries(requests, fetch, locations, work_dir, retries, pause_s)
    accepted = responses.where(F.col("reason").isNull()).drop("attempt", "reason")
    ingest_run(accepted, locations, audit, analytic, work_dir)
    spark = requests.sparkSession
    counts = [
        spark.read.parquet(os.path.join(work_dir, part)).groupBy("payload_id").agg(F.count("*").alias(name))
        for part, name in (("batch", "rows_parsed"), ("audit_new", "audit_inserted"))
    ]
    report = responses.join(counts[0], "payload_id", "left").join(counts[1], "payload_id", "left").fillna(0, ["rows_parsed", "audit_inserted"])
    return _write_read(
        report.select("location_id", "attempt", "payload_id", "http_status", "reason", "rows_parsed", "audit_inserted"), os.path.join(work_dir, "attempts")
    )


def publish_models(observations: DataFrame, work_dir: str, store_staged: bool = False) -> dict[str, DataFrame]:
    """Publish staging as a view and write the four marts (also named as views), daily first.

    The weekly, profile and extreme marts read the written daily table, so the
    deduplication and the daily aggregation run once.  With ``store_staged`` the staging view
    reads written rows, so that checks over it don't deduplicate the store again.
    """
    staged = models.stage(observations)
    if store_staged:
        staged = _write_read(staged, os.path.join(work_dir, STAGING_VIEW))
    staged.createOrReplaceTempView(STAGING_VIEW)
    daily = _write_read(models.daily_summary(staged), os.path.join(work_dir, DAILY_TABLE), order_by=["city", "record_date"])
    weekly, profile, extreme = publish_derived(daily, work_dir)
    # The written marts are also named in the session, so SQL can query them directly.
    for name, table in ((DAILY_TABLE, daily), (WEEKLY_TABLE, weekly), (PROFILE_TABLE, profile), (EXTREME_TABLE, extreme)):
        table.createOrReplaceTempView(name)
    return {
        STAGING_VIEW: staged,
        DAILY_TABLE: daily,
        WEEKLY_TABLE: weekly,
        PROFILE_TABLE: profile,
        EXTREME_TABLE: extreme,
    }


def publish_derived(daily: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the three marts that follow from the daily one: weekly, profile, extreme."""
    return (
        _write_read(models.weekly_trends(daily), os.path.join(work_dir, WEEKLY_TABLE), order_by=["city", "week_start_date"]),
        _write_read(models.city_profile(daily), os.path.join(work_dir, PROFILE_TABLE), order_by=["city"]),
        _write_read(models.extreme_events(daily), os.path.join(work_dir, EXTREME_TABLE), order_by=["city", "record_date"]),
    )


def screened_marts(staged: DataFrame, work_dir: str) -> DataFrame:
    """Build the marts without impossible readings; per distorted day, its values before and after.

    Impossible readings are written to ``work_dir/quarantined_readings`` and count as missing;
    their hours stay.  The four marts are written under their usual names.
    """
    staged = _write_read(staged, os.path.join(work_dir, STAGING_VIEW))
    readings = staged.unpivot(["city", "country", "recorded_at", "record_date"], list(models.POSSIBLE), "column", "value")
    wrong = None
    for name in models.POSSIBLE:
        here = (F.col("column") == name) & ~models.is_possible(name, F.col("value"))
        wrong = here if wrong is None else wrong | here
    quarantined = _write_read(readings.where(wrong), os.path.join(work_dir, "quarantined_readings"))

    screened = staged.withColumns({name: F.when(models.is_possible(name, F.col(name)), F.col(name)) for name in models.POSSIBLE})
    daily = _write_read(models.daily_summary(screened), os.path.join(work_dir, DAILY_TABLE), order_by=["city", "record_date"])
    publish_derived(daily, work_dir)

    key = ["city", "country", "record_date"]
    days = quarantined.groupBy(*key).agg(F.count("*").alias("removed_readings"))

    def on_those_days(rows: DataFrame, how: str) -> DataFrame:
        same = None
        for c in key:
            equal = rows[c].eqNullSafe(days[c])
            same = equal if same is None else same & equal
        return rows.join(days, same, how)

    def judged(summary: DataFrame, prefix: str) -> DataFrame:
        scored = models.severity(summary)
        level = S.severity_level("severity_score", with_normal=True)
        return scored.select(*key, F.struct(F.col("avg_temp_c"), F.col("max_temp_c"), level.alias("severity_level")).alias(prefix))

    before = judged(models.daily_summary(on_those_days(staged, "left_semi")), "before")
    after = judged(on_those_days(daily, "left_semi"), "after")
    both = before.withColumn("after", F.lit(None).cast(after.schema["after"].dataType)).unionByName(
        after.withColumn("before", F.lit(None).cast(before.schema["before"].dataType))
    )
    counted = both.withColumn("removed_readings", F.lit(None).cast("bigint")).unionByName(days, allowMissingColumns=True)
    # All three have one row per day, so one grouping brings them together.
    found = counted.groupBy(*key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("removed_readings", "before", "after")])
    compared = [F.col(f"{side}.{c}").alias(prefix + c) for c in ("avg_temp_c", "max_temp_c", "severity_level") for side, prefix in (("before", ""), ("after", "screened_"))]
    return found.select(*key, "removed_readings", *compared)


def transform_report(published: dict[str, DataFrame]) -> DataFrame:
    """Rows per published model.  Staging's count is the sum of daily record counts,
    which covers every staged row, so staging is not recomputed just to count it."""
    daily = published[DAILY_TABLE]
    parts = [
        daily.agg(F.coalesce(F.sum("hourly_records_count"), F.lit(0)).alias("row_count")).select(
            F.lit(STAGING_VIEW).alias("model"), F.lit("view").alias("kind"), "row_count"
        )
    ]
    for name in (DAILY_TABLE, WEEKLY_TABLE, PROFILE_TABLE, EXTREME_TABLE):
        parts.append(
            published[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("model"), F.lit("table").alias("kind"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "kind", F.col("row_count").cast("bigint"))


def check_suite(published: dict[str, DataFrame], checks=Q.DEFAULT_CHECKS) -> DataFrame:
    """The declared checks over the published staging view and marts."""
    return Q.run_checks(published, checks)


def daily_refresh(
    payloads: DataFrame,
    locations: DataFrame,
    audit: Store,
    analytic: Store,
    as_of: dt.datetime,
    work_dir: str,
    publication: Publication | None = None,
) -> DataFrame:
    """Ingest, rebuild staging and marts from the new analytic store, then check.

    Returns the check report: the declared checks plus the freshness rule on the
    analytic store at ``as_of``.  Checks report; they do not stop publication.  With a
    ``publication``, the marts are written there, and readers are switched to them.
    """
    ingest_run(payloads, locations, audit, analytic, os.path.join(work_dir, "ingest"))
    store_rows = analytic.read().drop(PARTITION)
    folder = publication.new_folder() if publication else os.path.join(work_dir, "models")
    published = publish_models(store_rows, folder, store_staged=True)
    if publication:
        publication.switch(folder)
    report = check_suite(published).unionByName(Q.freshness_as_check(Q.freshness(store_rows, as_of)))
    return _write_read(report, os.path.join(work_dir, "check_report"))


def publish_refresh(observations: DataFrame, publication: Publication) -> dict[str, DataFrame]:
    """Build the four marts from ``observations`` and switch readers to them, all at once."""
    folder = publication.new_folder()
    published = publish_models(observations, folder)
    publication.switch(folder)
    return published


def refresh_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart, the rows that a refresh added, removed and changed."""
    report = None
    for name, keys in MART_KEYS.items():
        row = changes(before[name], after[name], keys).select(F.lit(name).alias("model"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def build_daily_mart(observations: DataFrame, path: str) -> DataFrame:
    """Write the daily mart in ``year_month`` folders (by record_date) and read it back."""
    daily = models.daily_summary(models.stage(observations))
    return _write_read(with_year_month(daily, "record_date"), path, [PARTITION])


def incremental_refresh(analytic: Store, batch: DataFrame, daily_path: str) -> DataFrame:
    """Append ``batch`` and recompute the daily mart only for the months it touches.

    Keys never cross months, so recomputing a touched month from all its stored rows
    gives that month's exact daily rows; other month folders are left as they are
    (dynamic partition overwrite).  The weekly, profile and extreme marts are then rebuilt
    from it, beside it.  Returns the daily mart after the refresh.
    """
    spark = batch.sparkSession
    analytic.append(batch)
    touched = [
        r[0] for r in with_year_month(batch).select(PARTITION).where(F.col(PARTITION).isNotNull()).distinct().collect()
    ]
    if touched:
        month_rows = analytic.read_months(touched).drop(PARTITION)
        fresh = with_year_month(models.daily_summary(models.stage(month_rows)), "record_date")
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(daily_path)
        )
    daily = spark.read.parquet(daily_path).select(*models.DAILY_COLUMNS)
    publish_derived(daily, os.path.dirname(daily_path))
    return daily
