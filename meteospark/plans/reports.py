"""Operational reports over the stores and the marts.

Each function is DataFrame -> DataFrame.  Notes on plan shape are given where a
report touches the raw store, whose busiest place may hold a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.rounding import to_decimal
from meteospark.functions.severity import DEFAULT_RULES
from meteospark.functions.weather import nan_to_null
from meteospark.sources.schemas import AUDIT_DECIMALS, OBSERVATION_COLUMNS


def first_cities(observations: DataFrame, limit: int = 20) -> DataFrame:
    """Stored rows of the first ``limit`` cities by name, all that ``condition_counts`` needs.

    Every city gives a count, so later ones can't be reported.  Finding the names first
    spares finding the newest versions of the whole store.
    """
    return _of_first(observations.where("recorded_at is not null"), limit, {"city": F.col("city")}, [F.col("city").asc()])


def first_days(observations: DataFrame, limit: int = 10) -> DataFrame:
    """Stored rows of the first ``limit`` days by city, newest first, all that ``latest_days`` needs."""
    keys = {"city": F.col("city"), "day": F.to_date("recorded_at")}
    return _of_first(observations, limit, keys, [F.col("city").asc(), F.col("day").desc()])


def _of_first(rows: DataFrame, limit: int, keys: dict, order: list) -> DataFrame:
    named = [value.alias(name) for name, value in keys.items()]
    chosen = rows.select(*named).dropna().distinct().orderBy(*order).limit(limit)
    # ``limit`` rows at most are sent to all tasks.
    same = F.struct(*named) == F.col("chosen")
    return rows.join(F.broadcast(chosen.select(F.struct(*keys).alias("chosen"))), same, "left_semi")


def condition_counts(staged: DataFrame, limit: int = 20) -> DataFrame:
    """Hourly rows per (city, label), first ``limit`` rows by city, then count desc."""
    counts = staged.groupBy("city", "weather_description").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(
        F.col("city").asc(), F.col("n").desc(), F.col("weather_description").asc()
    ).limit(limit)


def latest_days(daily: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` daily rows ordered by city, then newest date first."""
    return (
        daily.orderBy(F.col("city").asc(), F.col("record_date").desc(), F.col("country").asc())
        .limit(limit)
        .select("city", "record_date", "avg_temp_c", "total_precipitation_mm", "dominant_weather")
    )


def code_label_counts(staged: DataFrame) -> DataFrame:
    """Rows and distinct cities per weather code, with the code's label."""
    return staged.groupBy("weather_code", "weather_description").agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        F.count_distinct("city").alias("cities"),
    ).select("weather_code", "weather_description", "hourly_rows", "cities")


def layer_validation(audit: DataFrame, observations: DataFrame, daily: DataFrame) -> DataFrame:
    """Row counts and first/last dates per city in the audit store, raw store and daily mart."""
    audit_part = audit.groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.to_date("recorded_at")).alias("first_date"),
        F.max(F.to_date("recorded_at")).alias("last_date"),
    ).withColumn("layer", F.lit("audit"))
    raw_part = observations.groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.to_date("recorded_at")).alias("first_date"),
        F.max(F.to_date("recorded_at")).alias("last_date"),
    ).withColumn("layer", F.lit("analytic"))
    daily_part = daily.groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
    ).withColumn("layer", F.lit("daily"))
    cols = ["layer", "city", "row_count", "first_date", "last_date"]
    return audit_part.select(*cols).unionByName(raw_part.select(*cols)).unionByName(daily_part.select(*cols))


def version_stats(observations: DataFrame) -> DataFrame:
    """Per city: raw rows, hours, hours with several rows, most rows in one hour, repeats.

    Plan: distinct rows first (hashing on all columns spreads the versions of a hot
    hour over many tasks), then per (city, hour) with map-side partial counts, then
    per city.  No step sends all versions of one hour to one task.
    """
    keyed = observations.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
    distinct_rows = keyed.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    hours = distinct_rows.groupBy("city", "recorded_at").agg(
        F.sum("copies").alias("rows_in_hour"),
        F.count(F.lit(1)).alias("distinct_in_hour"),
    )
    return hours.groupBy("city").agg(
        F.sum("rows_in_hour").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("rows_in_hour") > 1).alias("multi_version_hours"),
        F.max("rows_in_hour").cast("bigint").alias("max_versions"),
        (F.sum("rows_in_hour") - F.sum("distinct_in_hour")).cast("bigint").alias("repeated_rows"),
    )


def store_divergence(audit: DataFrame, latest: DataFrame) -> DataFrame:
    """Hours whose first stored audit value differs from the newest analytic version.

    Analytic values are converted to the audit types (half away from zero, NaN as
    NULL) before a NULL-safe comparison of the five measured columns.  Both sides
    hold one row per key, so the equi-join cannot fan out.
    """
    measured = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    a = audit.select(
        "city", "recorded_at", F.col("ingested_at").alias("audit_ingested_at"),
        *[F.col(m).alias(f"a_{m}") for m in measured], F.col("weather_code").alias("a_weather_code"),
    )
    b = latest.select(
        "city", "recorded_at", F.col("ingested_at").alias("latest_ingested_at"),
        *[to_decimal(m, *AUDIT_DECIMALS[m]).alias(f"b_{m}") for m in measured],
        F.col("weather_code").alias("b_weather_code"),
    )
    joined = a.join(b, ["city", "recorded_at"], "inner")
    changed = None
    for m in [*measured, "weather_code"]:
        term = (~F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))).cast("int")
        changed = term if changed is None else changed + term
    return (
        joined.withColumn("changed_columns", changed.cast("int"))
        .where(F.col("changed_columns") > 0)
        .select(
            "city", "recorded_at", "audit_ingested_at", "latest_ingested_at", "changed_columns",
            (F.col("b_temperature_c") - F.col("a_temperature_c")).cast("double").alias("temperature_change_c"),
        )
    )


def incomplete_days(daily: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Days with fewer than 24 hourly rows, marking each city's first and last day."""
    w = Window.partitionBy("city")
    flagged = daily.select(
        "city", "country", "record_date", "hourly_records_count",
        (F.col("record_date") == F.min("record_date").over(w)).alias("first_day"),
        (F.col("record_date") == F.max("record_date").over(w)).alias("last_day"),
    )
    return flagged.where(F.col("hourly_records_count") < hours_per_day).select(
        "city", "country", "record_date", "hourly_records_count",
        (F.lit(hours_per_day) - F.col("hourly_records_count")).cast("bigint").alias("missing_hours"),
        "first_day", "last_day",
    )


def city_identity_conflicts(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Cities whose stored rows disagree on country or position, or configured twice.

    Identities are reduced to distinct (city, country, latitude, longitude) first, with
    map-side partial aggregation, so a hot city contributes a handful of rows.
    """
    identities = (
        observations.where(F.col("city").isNotNull())
        .select("city", "country", "latitude", "longitude")
        .distinct()
    )
    per_city = identities.groupBy("city").agg(
        F.count_distinct("country").alias("countries"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("positions"),
        F.count(F.lit(1)).alias("identities"),
    )
    configured = locations.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("configured_rows")
    )
    both = per_city.join(configured, "city", "full_outer")
    return both.where(
        (F.coalesce(F.col("identities"), F.lit(0)) > 1) | (F.coalesce(F.col("configured_rows"), F.lit(0)) > 1)
    ).select(
        "city",
        F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce("configured_rows", F.lit(0)).cast("bigint").alias("configured_rows"),
    )


def severity_level_counts(extreme: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Extreme days per (city, country, level) and the days each flag fired."""
    return extreme.groupBy("city", "country", "severity_level").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count_if(F.col(r.name)).alias(r.count_name) for r in rules],
    )


def repeated_responses(payloads: DataFrame) -> DataFrame:
    """Responses fetched more than once for one place and window with the same body.

    Bodies are grouped by their SHA-256 digest and length rather than by the text
    itself, so the shuffle carries 40 bytes per response instead of the ~30 kB body.
    """
    keyed = payloads.where(F.col("body").isNotNull()).withColumns(
        {"body_digest": F.sha2("body", 256), "body_length": F.length("body")}
    )
    groups = keyed.groupBy("location_id", "start_date", "end_date", "body_digest", "body_length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("first_payload_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return groups.where(F.col("copies") > 1).select(
        "location_id", "start_date", "end_date", "copies", "first_payload_id",
        "first_fetched_at", "last_fetched_at",
    )


def approx_dominant_weather(staged: DataFrame, max_items_tracked: int = 16) -> DataFrame:
    """Dominant label per city-day from a frequent-items sketch, with its estimated count.

    ``approx_top_k`` keeps a bounded sketch per group and merges sketches across
    partitions; with at least as many tracked items as labels it is exact.
    """
    top = staged.groupBy("city", "country", "record_date").agg(
        F.expr(f"approx_top_k(weather_description, 1, {max_items_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return top.select(
        "city", "country", "record_date",
        F.col("top")[0]["item"].alias("dominant_weather"),
        F.col("top")[0]["count"].cast("bigint").alias("dominant_count"),
        "n",
    )


def extreme_spells(severity: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Unbroken runs of days on which a flag is true, per (city, country) and flag.

    ``severity`` holds one row per day with a column per flag.  Days of one run share the
    difference between their date and their rank.  A group holds a place's days, so its size
    is bounded by the stored time span.
    """
    fired = F.array_compact(F.array(*[F.when(F.col(r.name), F.lit(r.name)) for r in rules]))
    days = severity.select("city", "country", "record_date", F.explode(fired).alias("flag"))
    rank = F.row_number().over(Window.partitionBy("city", "country", "flag").orderBy("record_date"))
    spells = days.withColumn("_spell", F.date_sub("record_date", rank)).groupBy("city", "country", "flag", "_spell")
    return spells.agg(F.min("record_date").alias("start_date"), F.max("record_date").alias("end_date"), F.count("*").alias("days")).drop("_spell")


def forecast_accuracy(observations: DataFrame, latest: DataFrame, utc_offset_hours: int = 3) -> DataFrame:
    """How far stored forecasts were off the value stored once their hour had begun, by lead time.

    ``latest`` holds the newest version of each hour.  Hours are local wall time,
    ``utc_offset_hours`` ahead of the ingest clock.  The median is exact; its state holds the
    distinct differences of a lead time, which the measuring scale bounds.
    """
    begins = F.col("recorded_at") - F.make_dt_interval(hours=F.lit(utc_offset_hours))
    forecasts = observations.where(F.col("city").isNotNull() & (begins > F.col("ingested_at"))).distinct()
    outcome = latest.select(
        "city", "recorded_at", F.col("ingested_at").alias("seen_at"), F.col("temperature_c").alias("temperature"), F.col("precipitation_mm").alias("rain")
    )
    lead = begins - F.col("ingested_at")
    said, fell = nan_to_null("precipitation_mm") > 0, nan_to_null("rain") > 0
    pairs = forecasts.join(outcome, ["city", "recorded_at"]).where(F.col("seen_at") >= begins)
    return pairs.select(
        (F.extract(F.lit("DAY"), lead) * 24 + F.extract(F.lit("HOUR"), lead)).cast("int").alias("lead_hours"),
        F.abs(nan_to_null("temperature_c") - nan_to_null("temperature")).alias("error"),
        said.alias("said"),
        fell.alias("fell"),
    ).groupBy("lead_hours").agg(
        F.count("*").alias("forecasts"),
        F.median("error").alias("temp_median_error_c"),
        F.count_if(F.col("said") & F.col("fell")).alias("rain_hits"),
        F.count_if(~F.col("said") & F.col("fell")).alias("rain_misses"),
        F.count_if(F.col("said") & ~F.col("fell")).alias("false_alarms"),
    )


def _median(ordered: Column) -> Column:
    """The median of a sorted array, the mean of the middle two for an even count; NULL if empty."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _worked_out(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row, however often later columns and filters use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def unusual_days(daily: DataFrame, days: int = 28, least_days: int = 14, limit: float = 3.5) -> DataFrame:
    """Days on which a measure was far from its city's own previous ``days`` days.

    The distance from their median is counted in median absolute deviations, scaled so that
    ``score`` reads like a number of standard deviations; a few glitches move neither.  Days
    with fewer than ``least_days`` known days before them, or equal values only, aren't judged.
    """
    measures = ["avg_temp_c", "avg_humidity_pct", "avg_wind_speed_kmh"]
    values = daily.unpivot(["city", "country", "record_date"], measures, "measure", "value").where(F.col("value").isNotNull())
    before = Window.partitionBy("city", "country", "measure").orderBy(F.unix_date("record_date")).rangeBetween(-days, -1)
    # A baseline holds one value a day at most.
    known = values.withColumn("_before", F.collect_list("value").over(before)).where(F.size("_before") >= least_days)
    judged = _worked_out(known, "_baseline", F.sort_array("_before"))
    judged = _worked_out(judged, "typical_value", _median(F.col("_baseline")))
    judged = _worked_out(judged, "_off", F.sort_array(F.transform("_baseline", lambda v: F.abs(v - F.col("typical_value")))))
    judged = _worked_out(judged, "spread", _median(F.col("_off"))).where(F.col("spread") > 0)
    scored = judged.withColumn("score", F.lit(0.6745) * (F.col("value") - F.col("typical_value")) / F.col("spread"))
    return scored.where(F.abs("score") > limit).select("city", "country", "record_date", "measure", "value", "typical_value", "spread", "score")
