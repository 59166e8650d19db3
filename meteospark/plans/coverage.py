"""What the stores hold and lack: missing hours per place, and what each response added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.weather import year_month
from meteospark.operators import audit as A


def stored_hours(observations: DataFrame) -> DataFrame:
    """Per city and day, the stored hours as bits of one number, with the first and last time.

    The many versions of a busy place shrink to one row per day before the shuffle.
    """
    return (
        observations.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
        .groupBy("city", F.to_date("recorded_at").alias("day"))
        .agg(
            F.bit_or(F.expr("shiftleft(1, hour(recorded_at))")).alias("stored"),
            F.min("recorded_at").alias("first"),
            F.max("recorded_at").alias("last"),
        )
    )


def missing_hours(observations: DataFrame) -> DataFrame:
    """Per city and day, the hours that a city lacks between its first and last stored hour, as bits."""
    days = stored_hours(observations)
    spans = days.groupBy("city").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    every_day = spans.select("city", "first", "last", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    first_hour = F.when(F.to_date("first") == F.col("day"), F.hour("first")).otherwise(0)
    last_hour = F.when(F.to_date("last") == F.col("day"), F.hour("last")).otherwise(23)
    # All bits up to the last hour, less those before the first.
    wanted = F.call_function("shiftleft", F.lit(2), last_hour) - F.call_function("shiftleft", F.lit(1), first_hour)
    missing = every_day.join(days.select("city", "day", "stored"), ["city", "day"], "left").select(
        "city", "day", wanted.bitwiseAND(F.bitwise_not(F.coalesce("stored", F.lit(0)))).alias("missing")
    )
    return missing.where("missing > 0")


def store_gaps(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Per configured place and month, the hours missing between its first and last stored hour.

    ``start_date`` and ``end_date`` enclose the month's missing hours, as a request needs them.
    """
    return gaps_by_month(missing_hours(observations), locations)


def gaps_by_month(missing: DataFrame, locations: DataFrame) -> DataFrame:
    """Days with missing hours, summed up per configured place and month."""
    configured = locations.select("location_id", "city", "active")
    gaps = missing.groupBy("city", year_month("day").alias("year_month")).agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum(F.bit_count("missing")).cast("bigint").alias("missing_hours")
    )
    return configured.join(gaps, "city").select("location_id", "city", "active", "year_month", "start_date", "end_date", "missing_hours")


def filled_gaps(requests: DataFrame, missing: DataFrame, observations: DataFrame) -> DataFrame:
    """Per request, how many of the hours that were ``missing`` the store holds now."""
    now = stored_hours(observations).select("city", "day", "stored")
    filled = (
        missing.join(now, ["city", "day"])
        .groupBy("city", year_month("day").alias("year_month"))
        .agg(F.sum(F.bit_count(F.col("missing").bitwiseAND(F.col("stored")))).cast("bigint").alias("filled_hours"))
    )
    before, after = F.col("missing_hours"), F.coalesce("filled_hours", F.lit(0).cast("bigint"))
    return requests.join(filled, ["city", "year_month"], "left").select(
        "location_id", "city", "year_month", "start_date", "end_date", before.alias("missing_before"), after.alias("filled_hours"), (before - after).alias("missing_after")
    )


def payload_coverage(payloads: DataFrame, parsed: DataFrame, audit: DataFrame) -> DataFrame:
    """Per response, how many of its hours are new to the audit store, revised, unchanged or refused.

    ``parsed`` holds the responses' hourly rows and is read more than once, so it should be a
    written table.  An hour is compared with the stored row of its key or, if the store lacks
    it, with the row of this batch that an insert would take.
    """
    values = F.struct("temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh", "weather_code")
    stored = A.in_time_range(audit, A.time_range(parsed)).groupBy("city", "recorded_at").agg(F.min_by(values, "id").alias("stored"))
    order = A.first_version_first()
    rows = (
        A.conform_audit(parsed)
        .select("payload_id", "city", "recorded_at", values.alias("own"), F.row_number().over(order).alias("n"), F.first(values).over(order).alias("taken"))
        .join(stored, ["city", "recorded_at"], "left")
    )
    new = F.col("stored").isNull() & (F.col("n") == 1)
    same = F.col("own").eqNullSafe(F.coalesce("stored", "taken"))
    accepted = rows.groupBy("payload_id").agg(
        F.count_if(new).alias("new_hours"), F.count_if(~new & ~same).alias("revised_hours"), F.count_if(~new & same).alias("unchanged_hours")
    )
    hours = parsed.groupBy("payload_id").agg(F.count("*").alias("hours"))
    counts = ["hours", "new_hours", "revised_hours", "unchanged_hours"]
    found = (
        payloads.select("payload_id", "location_id", "start_date", "end_date")
        .join(hours, "payload_id", "left")
        .join(accepted, "payload_id", "left")
        .fillna(0, counts)
    )
    refused = F.col("hours") - F.col("new_hours") - F.col("revised_hours") - F.col("unchanged_hours")
    return found.select("payload_id", "location_id", "start_date", "end_date", "hours", refused.alias("refused_hours"), *counts[1:])
