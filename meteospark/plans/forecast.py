"""Next-day mean temperatures, predicted from the days before.

A day is compared with the median of its city's previous week, which a single glitch doesn't
move.  What the model learns is how far from that median the next day lies, given how the last
days departed from it.  Its loss grows only linearly with large errors, so the days with
glitches weigh little.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last_departure", "second_departure", "third_departure", "humidity_departure", "rained"]
#: Departures beyond this many degrees count as that many: they are glitches.
MOST = 15.0
#: With fewer days to learn from, the median itself is the prediction.
LEAST_DAYS = 50


def day_features(daily: DataFrame) -> DataFrame:
    """Per city and day, features from earlier days only; days without a known day before are left out."""
    number = F.datediff("record_date", F.lit("1970-01-01").cast("date"))
    days = Window.partitionBy("city", "country").orderBy("_number")

    def ago(column: str, n: int) -> Column:
        return F.max(column).over(days.rangeBetween(-n, -n))

    def usual(column: str) -> Column:
        return F.percentile(column, F.lit(0.5)).over(days.rangeBetween(-7, -1))

    def departure(n: int) -> Column:
        return F.coalesce(F.greatest(F.least(ago("avg_temp_c", n) - usual("avg_temp_c"), F.lit(MOST)), F.lit(-MOST)), F.lit(0.0))

    found = daily.withColumn("_number", number).select(
        "city", "country", "record_date",
        F.col("avg_temp_c").alias("actual_temp_c"),
        ago("avg_temp_c", 1).alias("baseline_temp_c"),
        usual("avg_temp_c").alias("usual_temp_c"),
        *(departure(n).alias(name) for n, name in enumerate(FEATURES[:3], 1)),
        F.coalesce(ago("avg_humidity_pct", 1) - usual("avg_humidity_pct"), F.lit(0.0)).alias("humidity_departure"),
        F.coalesce((ago("total_precipitation_mm", 1) > 0).cast("double"), F.lit(0.0)).alias("rained"),
    )
    return found.where(F.col("actual_temp_c").isNotNull() & F.col("baseline_temp_c").isNotNull())


def train(features: DataFrame) -> PipelineModel | None:
    """A model of how far the next day lies from the usual temperature; None for too few days."""
    rows = features.withColumn("departure", F.greatest(F.least(F.col("actual_temp_c") - F.col("usual_temp_c"), F.lit(MOST)), F.lit(-MOST)))
    if rows.count() < LEAST_DAYS:
        return None
    regression = LinearRegression(featuresCol="features", labelCol="departure", predictionCol="predicted_departure", loss="huber", regParam=0.01)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)


def next_day_temperature(daily: DataFrame, test_from: dt.date, work_dir: str) -> DataFrame:
    """Predictions for the days from ``test_from`` on, by a model that has seen earlier days only.

    The features are written to ``work_dir/features`` and the model to ``work_dir/model``.
    """
    path = os.path.join(work_dir, "features")
    day_features(daily).write.mode("overwrite").parquet(path)
    features = daily.sparkSession.read.parquet(path)
    model = train(features.where(F.col("record_date") < F.lit(test_from)))
    tested = features.where(F.col("record_date") >= F.lit(test_from))
    if model is None:
        tested = tested.withColumn("predicted_departure", F.lit(0.0))
    else:
        model.write().overwrite().save(os.path.join(work_dir, "model"))
        tested = model.transform(tested)
    return tested.select(
        "city", "country", "record_date", "actual_temp_c", "baseline_temp_c", (F.col("usual_temp_c") + F.col("predicted_departure")).alias("predicted_temp_c")
    )
