"""Structured Streaming jobs: live newest versions, daily summary, alerts, freshness, ingest.

Observation rows may arrive in any order, with revisions of an hour up to a month
late and older versions after newer ones.  ``LiveObservations`` appends, per micro-batch
and under its id (partitions replaced on replay, so replays are idempotent):

``latest_changes``  the newest version among the batch's rows of every key it touched;
``daily_changes``   the recomputed daily rows of every touched day, from all its keys.

The views read them back: the newest version per key, and per (city, record_date)
the rows of the latest batch that touched the day (so a day whose country changed
drops its old row).  Extreme-weather alerts are the severity rules over the daily
view: an alert raised for a day that later scores 0 or NULL disappears with the
day's next revision.

Earlier versions are read again only for the months that a micro-batch touches.  That is
cheap for new rows, but not for a backlog cut into many micro-batches, so a scheduled run
takes up all that has arrived in one.

No watermark is set: the stream may deliver rows in any order, and a watermark would
drop legitimate late revisions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteospark.functions.severity import DEFAULT_RULES, severity_level
from meteospark.functions.weather import calendar_parts, describe_code, nan_to_null, year_month
from meteospark.operators.dedup import latest_by_key
from meteospark.operators.store import Store
from meteospark.plans import jobs, models
from meteospark.sources import files
from meteospark.sources.schemas import API_PAYLOADS, AUDIT_COLUMNS, MEASURES, OBSERVATION_COLUMNS, OBSERVATIONS
from meteospark.sources.tables import table_path

BATCH = "batch_id"
MONTH = "year_month"


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table (a folder of files, or a single file) read as a file stream."""
    path = table_path(root, name)
    if files.is_file(spark, path):
        # A file stream source watches a folder or a glob; this glob matches the file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(writer, checkpoint: str, trigger: dict | None = None, spark: SparkSession | None = None,
               state_partitions: int | None = None) -> None:
    """Start ``writer`` with its checkpoint and wait for it.

    The default trigger processes everything available and stops (a scheduled run);
    pass e.g. ``{"processingTime": "5 minutes"}`` to keep the query running.

    A stateful query keeps the number of state partitions it starts with for its whole
    life (the checkpoint records it).  ``state_partitions`` (default: the smaller of the
    session's shuffle partitions and twice the cluster's default parallelism) is applied
    to the query's own copy of the session settings, taken when it starts; the
    session's setting is restored right after.
    """
    previous = None
    if spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        n = state_partitions or min(int(previous), 2 * spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, keys: tuple[str, ...]) -> None:
    """Write one micro-batch's rows under its batch id, sorted by key within files."""
    (
        df.sortWithinPartitions(MONTH, BATCH, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH, BATCH)
        .parquet(path)
    )


def _has_data(spark: SparkSession, path: str) -> bool:
    return any(name.startswith(MONTH + "=") for name, _, _ in files.children(spark, path))


def _shared_months(spark: SparkSession, path: str) -> list[int]:
    """Months that several micro-batches wrote; any other holds each of its keys from one only."""
    months = [name for name, _, _ in files.children(spark, path) if name.startswith(MONTH + "=")]
    batches = {m: [n for n, _, _ in files.children(spark, os.path.join(path, m)) if n.startswith(BATCH + "=")] for m in months}
    return [int(m.partition("=")[2]) for m in months if len(batches[m]) > 1]


class LiveObservations:
    """Keeps newest versions and the daily mart current as observation rows stream in."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.latest_path = os.path.join(work_dir, "latest_changes")
        self.daily_path = os.path.join(work_dir, "daily_changes")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    # -- one micro-batch ---------------------------------------------------------------

    def process(self, arrived: DataFrame, batch_id: int) -> None:
        """Write the touched keys' newest versions and their days' rows under ``batch_id``."""
        tag = {MONTH: year_month("recorded_at"), BATCH: F.lit(batch_id).cast("long")}
        _write_batch(latest_by_key(arrived.select(*OBSERVATION_COLUMNS)).withColumns(tag), self.latest_path, ("city", "recorded_at"))
        if not _has_data(self.spark, self.latest_path):
            return
        log = self.spark.read.parquet(self.latest_path)
        newest = log.where(F.col(BATCH) == batch_id).select(*OBSERVATION_COLUMNS, MONTH)
        if batch_id > 0:
            months = [r[0] for r in newest.select(MONTH).distinct().collect()]
            day = F.to_date("recorded_at").alias("_day")
            earlier = log.where((F.col(BATCH) < batch_id) & F.col(MONTH).isin(months)).select("*", day)
            touched = earlier.join(newest.select("city", day).distinct(), ["city", "_day"], "left_semi")
            newest = latest_by_key(newest.unionByName(touched.select(*newest.columns)))
        daily = models.daily_summary(_stage_rows(newest))
        _write_batch(
            daily.withColumns({MONTH: year_month("record_date"), BATCH: F.lit(batch_id).cast("long")}),
            self.daily_path,
            ("city", "record_date"),
        )

    # -- running and views -------------------------------------------------------------

    def run(self, stream: DataFrame, trigger: dict | None = None, state_partitions: int | None = None) -> None:
        """Run the stream; see ``run_stream`` for ``trigger``.

        ``state_partitions``, if given, is the number of shuffle partitions of its micro-batches.
        """
        own = self.spark if state_partitions else None
        run_stream(stream.writeStream.foreachBatch(self.process), self.checkpoint, trigger, own, state_partitions)

    def latest_view(self) -> DataFrame:
        """Newest version of every (city, recorded_at) seen so far."""
        if not _has_data(self.spark, self.latest_path):
            return self.spark.createDataFrame([], OBSERVATIONS)
        log = self.spark.read.parquet(self.latest_path)
        shared = F.col(MONTH).isin(_shared_months(self.spark, self.latest_path))
        single, several = (log.where(c).select(*OBSERVATION_COLUMNS) for c in (~shared, shared))
        return single.unionByName(latest_by_key(several))

    def daily_view(self) -> DataFrame:
        """Current daily summary: per (city, record_date), the rows of its latest batch."""
        if not _has_data(self.spark, self.daily_path):
            return models.daily_summary(_stage_rows(self.spark.createDataFrame([], OBSERVATIONS)))
        daily = self.spark.read.parquet(self.daily_path)
        w = Window.partitionBy("city", "record_date")
        shared = F.col(MONTH).isin(_shared_months(self.spark, self.daily_path))
        current = daily.where(shared).withColumn("_last", F.max(BATCH).over(w)).where(F.col(BATCH) == F.col("_last"))
        return daily.where(~shared).select(*models.DAILY_COLUMNS).unionByName(current.select(*models.DAILY_COLUMNS))

    def alerts_view(self) -> DataFrame:
        """Current extreme-weather alerts: the severity rules over the daily view."""
        return models.extreme_events(self.daily_view())


def _stage_rows(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Staging columns for newest-version rows (NaN as NULL, calendar, label), after those in ``by``."""
    cleaned = rows.withColumns({m: nan_to_null(m) for m in MEASURES})
    return (
        cleaned.withColumns(calendar_parts("recorded_at"))
        .withColumn("weather_description", describe_code("weather_code"))
        .select(*by, *models.STAGING_COLUMNS)
    )


class AlertChangeLog:
    """Logs which extreme-weather alerts each ingest day raised, revised or withdrew.

    Rows arrive by ingest day, in order; a micro-batch may hold several days.  The newest
    versions of each hour are kept by micro-batch.  For every calendar day that new rows touch,
    the daily summary is worked out as it was known after each ingest day and before the first,
    all in one pass, and neighbouring alerts are compared.  Versions and changes are written
    under the micro-batch's number, so one that is repeated after a stop replaces its own rows.
    """

    KNOWN = "batch_date"
    BEFORE = "0001-01-01"

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.versions_path = os.path.join(work_dir, "versions")
        self.alerts_path = os.path.join(work_dir, "alerts_as_known")
        self.log_path = os.path.join(work_dir, "alert_changes")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    def process(self, arrived: DataFrame, batch_id: int) -> None:
        known, day = self.KNOWN, F.to_date("recorded_at").alias("record_date")
        tag = {MONTH: year_month("recorded_at"), BATCH: F.lit(batch_id).cast("long")}
        newest = latest_by_key(arrived.withColumn(known, F.to_date("ingested_at")), keys=("city", "recorded_at", known))
        _write_batch(newest.withColumns(tag), self.versions_path, ("city", "recorded_at"))
        if not _has_data(self.spark, self.versions_path):
            return
        versions = self.spark.read.parquet(self.versions_path)
        own = versions.where(F.col(BATCH) == batch_id)
        months = [r[0] for r in own.select(MONTH).distinct().collect()]
        before = F.lit(self.BEFORE).cast("date")
        dates = own.select("city", day, known).distinct()
        touched = dates.select("city", "record_date").distinct()
        dates = dates.unionByName(touched.withColumn(known, before))
        earlier = versions.where((F.col(BATCH) < batch_id) & F.col(MONTH).isin(months)).select("*", day).join(touched, ["city", "record_date"], "left_semi")
        held = own.select(*OBSERVATION_COLUMNS, known).unionByName(latest_by_key(earlier).withColumn(known, before).select(*OBSERVATION_COLUMNS, known))

        # Each version holds from its own date until its hour's next one.  A day's hours meet
        # its dates in one task, which sums them up before anything is shuffled again.
        until = F.lead(known).over(Window.partitionBy("city", "recorded_at").orderBy(known))
        spans = held.select(*OBSERVATION_COLUMNS, day, F.coalesce(known, before).alias("_since"), until.alias("_until"))
        holds = (F.col("_since") <= F.col(known)) & (F.col("_until").isNull() | (F.col(known) < F.col("_until")))
        as_known = spans.join(dates, ["city", "record_date"]).where(holds).select(known, *OBSERVATION_COLUMNS)
        daily = models.severity(models.daily_summary(_stage_rows(as_known, (known,)), (known,)))
        flags = [r.name for r in DEFAULT_RULES]
        alert = F.when(F.col("severity_score") > 0, F.struct(F.struct(*flags).alias("flags"), "severity_score")).alias("alert")

        # A country that a day no longer has counts as a day without an alert.
        key = ["city", "country", "record_date"]
        # Used twice below, so written once; a repeated micro-batch writes it anew.
        alerts_path = os.path.join(self.alerts_path, f"{BATCH}={batch_id}")
        daily.select(known, *key, alert).write.mode("overwrite").parquet(alerts_path)
        alerts = self.spark.read.parquet(alerts_path)
        every = alerts.select(*key).distinct().join(dates, ["city", "record_date"]).join(alerts, [known, *key], "left")
        last = F.lag("alert").over(Window.partitionBy(*key).orderBy(known))
        change = (
            F.when(F.col("last").isNull() & F.col("alert").isNotNull(), "raised")
            .when(F.col("last").isNotNull() & F.col("alert").isNull(), "withdrawn")
            .when(F.col("last.flags") != F.col("alert.flags"), "revised")
        )
        changes = every.withColumn("last", last).where(F.col(known) > before).withColumn("change", change).where(F.col("change").isNotNull())
        log = changes.select(
            known, *key, "change", "alert.flags.*", "alert.severity_score", severity_level(F.col("alert.severity_score")).alias("severity_level"),
            F.col("last.severity_score").alias("previous_score"),
        )
        _write_batch(log.withColumns({MONTH: year_month("record_date"), BATCH: F.lit(batch_id).cast("long")}), self.log_path, (known, *key))

    def run(self, stream: DataFrame, trigger: dict | None = None) -> None:
        """Run the stream; see ``run_stream`` for ``trigger``."""
        run_stream(stream.writeStream.foreachBatch(self.process), self.checkpoint, trigger)

    def view(self) -> DataFrame:
        """All changes so far."""
        flags = ", ".join(f"{r.name} boolean" for r in DEFAULT_RULES)
        schema = f"batch_date date, city string, country string, record_date date, change string, {flags}, severity_score int, severity_level string, previous_score int"
        if not _has_data(self.spark, self.log_path):
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.log_path)
        return log.drop(MONTH, BATCH)


class LiveCityFreshness:
    """Per city: newest ingest time, newest hour and raw row count, as rows stream in.

    A streaming aggregation (state: one row per city) in update mode; each micro-batch
    writes the cities it changed under its batch id, and the view keeps each city's
    latest row.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.path = os.path.join(work_dir, "city_freshness_changes")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    def run(self, stream: DataFrame, trigger: dict | None = None, state_partitions: int | None = None) -> None:
        """Run the stream; see ``run_stream`` for ``trigger`` and ``state_partitions``."""
        agg = stream.where(F.col("city").isNotNull()).groupBy("city").agg(
            F.max("ingested_at").alias("newest_ingested_at"),
            F.max("recorded_at").alias("newest_recorded_at"),
            F.count(F.lit(1)).alias("raw_rows"),
        )

        def write(df: DataFrame, batch_id: int) -> None:
            (
                df.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(self.path)
            )

        run_stream(agg.writeStream.outputMode("update").foreachBatch(write), self.checkpoint, trigger, self.spark, state_partitions)

    def view(self) -> DataFrame:
        if not any(name.startswith(BATCH + "=") for name, _, _ in files.children(self.spark, self.path)):
            return self.spark.createDataFrame([], "city string, newest_ingested_at timestamp_ntz, newest_recorded_at timestamp_ntz, raw_rows bigint")
        changes = self.spark.read.parquet(self.path)
        w = Window.partitionBy("city")
        latest = changes.withColumn("_last", F.max(BATCH).over(w)).where(F.col(BATCH) == F.col("_last"))
        return latest.select(
            "city", "newest_ingested_at", "newest_recorded_at", F.col("raw_rows").cast("bigint")
        )


class LiveIngest:
    """Validates and loads responses into both stores per micro-batch.

    Each micro-batch is one ``ingest_run``: the audit insert keeps only keys the store
    lacks, so a replayed batch adds nothing twice, and a per-batch marker keeps a
    replay from appending the analytic rows again.
    """

    def __init__(self, spark: SparkSession, locations: DataFrame, audit: Store, analytic: Store, work_dir: str):
        self.spark = spark
        self.locations = locations
        self.audit = audit
        self.analytic = analytic
        self.work_dir = work_dir
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_dir = os.path.join(self.work_dir, "batches", f"batch={batch_id}")
        # A marker records that this micro-batch's rows reached the analytic store, so a
        # replay after a failure does not append them twice.  The audit insert needs no
        # marker: it only ever adds keys the store lacks.
        marker = os.path.join(self.work_dir, "analytic_loaded", f"batch={batch_id}")
        done = files.exists(self.spark, marker)
        jobs.ingest_run(
            batch.select(*API_PAYLOADS.fieldNames()),
            self.locations,
            self.audit,
            self.analytic,
            batch_dir,
            append_analytic=not done,
        )
        if not done:
            files.create(self.spark, marker)

    def run(self, stream: DataFrame, trigger: dict | None = None) -> None:
        """Run the stream; see ``run_stream`` for ``trigger``."""
        run_stream(stream.writeStream.foreachBatch(self.process), self.checkpoint, trigger)

    def inserted_view(self) -> DataFrame:
        """Rows this stream added to the audit store (the store's own folder)."""
        own = Store(self.spark, self.audit.path, self.audit.schema)
        return own.read().select(*AUDIT_COLUMNS)
