"""The sketch-based dominant condition stays within its error bound of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meteospark import runs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dominant_within_bound(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    staged = runs.staging(spark, root)
    exact = staged.groupBy("city", "country", "record_date", "weather_description").agg(F.count(F.lit(1)).alias("c"))
    top = exact.groupBy("city", "country", "record_date").agg(F.max("c").alias("m"), F.sum("c").alias("day_rows"))
    got = runs.approx_dominant_weather(spark, root).alias("g")
    checked = (
        got.join(top, ["city", "country", "record_date"])
        .join(exact.withColumnRenamed("weather_description", "dominant_weather"),
              ["city", "country", "record_date", "dominant_weather"], "left")
        .select("day_rows", F.col("g.n").alias("got_n"), "m", F.coalesce("c", F.lit(0)).alias("c"), "dominant_count")
    )
    bad = checked.where(
        (F.col("got_n") != F.col("day_rows"))
        | (F.col("c") < F.col("m") - 0.05 * F.col("day_rows"))
        | (F.abs(F.col("dominant_count") - F.col("c")) > 0.05 * F.col("day_rows"))
    )
    assert got.count() == top.count()
    assert bad.count() == 0
