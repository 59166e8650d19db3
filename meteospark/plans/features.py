"""Training features for each city and day, from what was stored before the day began.

A store keeps revising its hours for weeks, so features taken from its newest versions would
tell a model what nobody knew at the time.  Here every stored version counts from the first day
that begins after it was stored, until a newer version of its hour does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import rounding as R
from meteospark.operators.dedup import latest_by_key
from meteospark.plans import models

#: Days before a day from which its features come.
DAYS_BACK = 7
#: What local time is ahead of UTC, in which ingest times are stored.
LOCAL_AHEAD = "INTERVAL '3' HOUR"


def known_days(versions: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """Daily summaries as they were known when each of the next ``days_back`` days began.

    ``days_later`` is how many days after ``record_date`` that was.
    """
    stored_on = F.to_date(F.col("ingested_at") + F.expr(LOCAL_AHEAD))
    since = F.greatest(F.lit(1), F.datediff(stored_on, F.to_date("recorded_at")) + 1)
    timed = versions.where(F.col("ingested_at").isNotNull()).withColumn("_since", since).where(F.col("_since") <= days_back)
    # Led by a number that hardly two hours share, the sort seldom has to compare texts.
    hour = ("_hour", "city", "recorded_at")
    timed = timed.withColumn("_hour", F.xxhash64("city", "recorded_at"))
    # At most one version for each hour and day it counts from goes on, however many there are.
    newest = latest_by_key(timed, (*hour, "_since"), together=hour)
    following = F.lead("_since", 1, days_back + 1).over(Window.partitionBy(*hour).orderBy("_since"))
    valid = newest.withColumn("_until", following - 1)
    spread = valid.withColumn("days_later", F.explode(F.sequence("_since", "_until")))
    return models.daily_summary(models.clean(spread, "days_later"), by=("days_later",))


def features_as_known(versions: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per row of ``daily``, with its mean temperature as target.

    The ``prev_`` columns are those of the day before and ``week_temp_c`` is the mean of the seven
    days before, all as known when the day began; NULL where nothing was.
    """
    before = {
        "prev_temp_c": "avg_temp_c",
        "prev_humidity_pct": "avg_humidity_pct",
        "prev_precipitation_mm": "total_precipitation_mm",
        "prev_wind_kmh": "avg_wind_speed_kmh",
        "prev_hours": "hourly_records_count",
    }
    known = (
        known_days(versions)
        .groupBy(F.col("city").alias("_city"), F.col("country").alias("_country"), F.date_add("record_date", F.col("days_later")).alias("_day"))
        .agg(*[F.max(F.when(F.col("days_later") == 1, F.col(c))).alias(name) for name, c in before.items()], R.rounded_mean("avg_temp_c", 2).alias("week_temp_c"))
    )
    same = (F.col("city") == F.col("_city")) & F.col("country").eqNullSafe(F.col("_country")) & (F.col("record_date") == F.col("_day"))
    return daily.join(known, same, "left").select(
        "city", "country", "record_date", *before, "week_temp_c", F.col("avg_temp_c").alias("target_temp_c")
    )
