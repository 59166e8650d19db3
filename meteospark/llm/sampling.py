"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of ``key``, or of the whole
    row where that is null.

    Labels are counted first, so that about one and a half times the bound, whatever the
    size of the table, reaches the window that cuts each label to the bound.
    """
    name = F.coalesce(F.col(key).cast("string"), F.xxhash64(*rows.columns).cast("string"))
    spread = F.pmod(F.xxhash64(name, F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    counts = rows.groupBy(label).agg(F.count("*").alias("_all"))
    # One row for each label: sent to all tasks, so that only chosen rows are shuffled.
    near = rows.join(F.broadcast(counts), label).where(spread * F.col("_all") < 1.5 * per_label + 20)
    order = Window.partitionBy(label).orderBy(spread, key)
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank", "_all")
