"""The staging view and the four marts, as DataFrame -> DataFrame functions.

Dependency chain::

    observations -> staging -> daily_summary -+-> weekly_trends
                                              +-> city_profile
                                              +-> extreme_events / severity_*

Weekly, profile and severity figures are always derived from the daily rows (means
of daily means, modes of daily modes), never from hourly rows.

Shuffles: staging hashes by ``(city, recorded_at)`` for the dedup; the daily mart by
``(city, country, record_date)`` with map-side partial aggregation; the weekly mart
once more by city, which serves both its grouping and its row-based window.  A city's
daily rows are bounded by the stored time span, so that partition stays small even
for the busiest place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import rounding as R
from meteospark.functions import severity as S
from meteospark.functions.weather import (
    calendar_parts,
    describe_code,
    dominant_label,
    heat_index,
    iso_day_of_week,
    iso_week_parts,
    nan_to_null,
)
from meteospark.operators.dedup import latest_by_key
from meteospark.sources.schemas import MEASURES

STAGING_COLUMNS = [
    "city", "country", "latitude", "longitude", "recorded_at", "record_date", "record_hour",
    "day_of_week", "record_month", "record_year", "temperature_c", "humidity_pct",
    "precipitation_mm", "wind_speed_kmh", "weather_code", "weather_description", "ingested_at",
]

DAILY_COLUMNS = [
    "city", "country", "record_date", "record_month", "record_year", "day_of_week",
    "avg_temp_c", "min_temp_c", "max_temp_c", "avg_humidity_pct", "total_precipitation_mm",
    "avg_wind_speed_kmh", "max_wind_speed_kmh", "dominant_weather", "hourly_records_count",
    "heat_index_approx",
]

WEEKLY_COLUMNS = [
    "city", "country", "iso_year", "iso_week", "week_start_date", "avg_temp_c", "min_temp_c",
    "max_temp_c", "total_precipitation_mm", "rainy_days", "avg_wind_speed_kmh",
    "avg_humidity_pct", "dominant_weather", "days_in_week", "wow_temp_delta_c",
    "wow_precipitation_delta_mm", "rolling_4w_avg_temp_c",
]

PROFILE_COLUMNS = [
    "city", "country", "first_record_date", "last_record_date", "total_days_observed",
    "overall_avg_temp_c", "all_time_min_temp_c", "all_time_max_temp_c", "temp_range_c",
    "overall_avg_humidity_pct", "avg_daily_precipitation_mm", "wettest_day_precipitation_mm",
    "rainy_days_count", "rainy_days_pct", "overall_avg_wind_speed_kmh",
    "all_time_max_wind_speed_kmh", "most_frequent_weather", "avg_heat_index",
]

EXTREME_DAILY_COLUMNS = [
    "city", "country", "record_date", "avg_temp_c", "max_temp_c", "min_temp_c",
    "total_precipitation_mm", "avg_wind_speed_kmh", "max_wind_speed_kmh", "avg_humidity_pct",
    "dominant_weather", "heat_index_approx",
]


#: The least and greatest value that each measurement can have.
POSSIBLE = {
    "temperature_c": (-90.0, 60.0),
    "humidity_pct": (0.0, 100.0),
    "precipitation_mm": (0.0, None),
    "wind_speed_kmh": (0.0, None),
}


def is_possible(measure: str, value: Column) -> Column:
    """Whether a reading can be true; infinite ones can't, and missing ones are nothing to judge."""
    least, most = POSSIBLE[measure]
    within = value < float("inf") if most is None else value <= most
    return value.isNull() | (value >= least) & within


def with_calendar(df: DataFrame, ts: str = "recorded_at") -> DataFrame:
    """Adds record_date, record_hour, day_of_week (ISO), record_month, record_year."""
    return df.withColumns(calendar_parts(ts))


def clean(versions: DataFrame, *others: str) -> DataFrame:
    """The staging columns of chosen versions, after the columns named in ``others``."""
    cleaned = versions.withColumns({m: nan_to_null(m) for m in MEASURES})
    return with_calendar(cleaned).withColumn("weather_description", describe_code("weather_code")).select(*others, *STAGING_COLUMNS)


def stage(observations: DataFrame) -> DataFrame:
    """Cleaned, labelled hourly rows: newest version per (city, recorded_at).

    NULL keys are dropped, NaN measurements become NULL, other values (glitches
    included) are kept, and each row gets calendar parts and a weather label.
    """
    return clean(latest_by_key(observations))


def daily_summary(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (city, country, record_date) with rounded means and extremes.

    Columns named in ``by`` are keys as well, such as the time up to which rows were known.

    Means and sums are exact over non-NULL values (see ``functions.rounding``),
    then rounded half to even.  The heat index uses the rounded daily means.
    """
    daily = staged.groupBy(*by, "city", "country", "record_date").agg(
        R.rounded_mean("temperature_c", 2).alias("avg_temp_c"),
        R.rounded_min("temperature_c", 2).alias("min_temp_c"),
        R.rounded_max("temperature_c", 2).alias("max_temp_c"),
        R.rounded_mean("humidity_pct", 2).alias("avg_humidity_pct"),
        R.rounded_sum("precipitation_mm", 3).alias("total_precipitation_mm"),
        R.rounded_mean("wind_speed_kmh", 2).alias("avg_wind_speed_kmh"),
        R.rounded_max("wind_speed_kmh", 2).alias("max_wind_speed_kmh"),
        dominant_label("weather_description").alias("dominant_weather"),
        F.count(F.lit(1)).alias("hourly_records_count"),
    )
    return daily.withColumns(
        {
            "record_month": F.month("record_date").cast("int"),
            "record_year": F.year("record_date").cast("int"),
            "day_of_week": iso_day_of_week("record_date"),
            "heat_index_approx": R.round_even(heat_index("avg_temp_c", "avg_humidity_pct"), 2),
        }
    ).select(*by, *DAILY_COLUMNS)


def weekly_trends(daily: DataFrame) -> DataFrame:
    """ISO-week rows per city with week-over-week deltas and a 4-week rolling mean.

    The window counts rows, not calendar weeks: a missing week is skipped.  Deltas
    are taken on the rounded weekly figures, as exact thousandths.
    """
    # One exchange by city serves both the weekly grouping and the per-city window.  A
    # city's daily rows are bounded by the stored time span, so this cannot skew the way
    # hourly rows of a busy place would.
    weeks = daily.withColumn("week_start_date", F.trunc("record_date", "week")).repartition("city")
    weekly = weeks.groupBy("city", "country", "week_start_date").agg(
        R.rounded_mean("avg_temp_c", 2).alias("avg_temp_c"),
        R.rounded_min("min_temp_c", 2).alias("min_temp_c"),
        R.rounded_max("max_temp_c", 2).alias("max_temp_c"),
        R.rounded_sum("total_precipitation_mm", 3).alias("total_precipitation_mm"),
        F.count_if(F.col("total_precipitation_mm") > 0).alias("rainy_days"),
        R.rounded_mean("avg_wind_speed_kmh", 2).alias("avg_wind_speed_kmh"),
        R.rounded_mean("avg_humidity_pct", 2).alias("avg_humidity_pct"),
        dominant_label("dominant_weather").alias("dominant_weather"),
        F.count(F.lit(1)).alias("days_in_week"),
    )
    parts = iso_week_parts("week_start_date")
    w = Window.partitionBy("city").orderBy("week_start_date", "country")
    temp_q = R.quantized("avg_temp_c")
    rain_q = R.quantized("total_precipitation_mm")
    return weekly.withColumns(
        {
            "iso_year": parts["iso_year"],
            "iso_week": parts["iso_week"],
            "wow_temp_delta_c": R.scaled_to_double(temp_q - F.lag(temp_q).over(w), 2),
            "wow_precipitation_delta_mm": R.scaled_to_double(rain_q - F.lag(rain_q).over(w), 3),
            "rolling_4w_avg_temp_c": R.window_rounded_mean(
                "avg_temp_c", w.rowsBetween(-3, Window.currentRow), 2
            ),
        }
    ).select(*WEEKLY_COLUMNS)


def city_profile(daily: DataFrame) -> DataFrame:
    """All-time climate profile per (city, country) from its daily rows."""
    prof = daily.groupBy("city", "country").agg(
        F.min("record_date").alias("first_record_date"),
        F.max("record_date").alias("last_record_date"),
        F.count(F.lit(1)).alias("total_days_observed"),
        R.rounded_mean("avg_temp_c", 2).alias("overall_avg_temp_c"),
        F.min(R.quantized("min_temp_c")).alias("_min_q"),
        F.max(R.quantized("max_temp_c")).alias("_max_q"),
        R.rounded_mean("avg_humidity_pct", 2).alias("overall_avg_humidity_pct"),
        R.rounded_mean("total_precipitation_mm", 3).alias("avg_daily_precipitation_mm"),
        R.rounded_max("total_precipitation_mm", 3).alias("wettest_day_precipitation_mm"),
        F.count_if(F.col("total_precipitation_mm") > 0).alias("rainy_days_count"),
        R.rounded_mean("avg_wind_speed_kmh", 2).alias("overall_avg_wind_speed_kmh"),
        R.rounded_max("max_wind_speed_kmh", 2).alias("all_time_max_wind_speed_kmh"),
        dominant_label("dominant_weather").alias("most_frequent_weather"),
        R.rounded_mean("heat_index_approx", 2).alias("avg_heat_index"),
    )
    return prof.withColumns(
        {
            "all_time_min_temp_c": R.scaled_to_double(F.col("_min_q"), 2),
            "all_time_max_temp_c": R.scaled_to_double(F.col("_max_q"), 2),
            "temp_range_c": R.scaled_to_double(F.col("_max_q") - F.col("_min_q"), 2),
            "rainy_days_pct": R.share_pct(F.col("rainy_days_count"), F.col("total_days_observed"), 1),
        }
    ).select(*PROFILE_COLUMNS)


def severity(daily: DataFrame, rules=S.DEFAULT_RULES, null_as_false: bool = False) -> DataFrame:
    """Daily rows with one boolean column per rule and ``severity_score``."""
    return daily.withColumns(S.flag_columns(rules, null_as_false)).withColumn(
        "severity_score", S.severity_score(rules)
    )


def extreme_events(daily: DataFrame, rules=S.DEFAULT_RULES) -> DataFrame:
    """Days with a score above 0.  A NULL flag voids the score and drops the day."""
    scored = severity(daily, rules).where(F.col("severity_score") > 0)
    return scored.select(
        *EXTREME_DAILY_COLUMNS,
        *[r.name for r in rules],
        "severity_score",
        S.severity_level("severity_score").alias("severity_level"),
    )


def severity_all_days(daily: DataFrame, rules=S.DEFAULT_RULES) -> DataFrame:
    """Every day with its flags, score, level (Normal for 0) and known-flag count."""
    return severity(daily, rules).select(
        "city",
        "country",
        "record_date",
        *[r.name for r in rules],
        "severity_score",
        S.severity_level("severity_score", with_normal=True).alias("severity_level"),
        S.flags_known(rules).alias("flags_known"),
    )


def severity_null_as_false(daily: DataFrame, rules=S.DEFAULT_RULES) -> DataFrame:
    """Days with a score above 0 when a flag on a NULL value counts as false."""
    scored = severity(daily, rules, null_as_false=True).where(F.col("severity_score") > 0)
    return scored.select(
        "city",
        "country",
        "record_date",
        *[r.name for r in rules],
        "severity_score",
        S.severity_level("severity_score").alias("severity_level"),
    )
