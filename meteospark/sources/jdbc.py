"""Exporting new audit rows to an external relational database over JDBC.

Only keys the database does not hold yet are written (first write wins there too).
The existing keys are read for the batch's time range only, so the comparison does
not scan the whole remote table, and the anti-join runs in Spark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import new_work_dir
from meteospark.sources.schemas import AUDIT_COLUMNS


def existing_keys(spark, url: str, table: str, start, end, properties: dict | None = None) -> DataFrame:
    """(city, recorded_at) keys the database holds between ``start`` and ``end``."""
    query = (
        f"SELECT city, recorded_at FROM {table} "
        f"WHERE recorded_at >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}' "
        f"AND recorded_at <= TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}'"
    )
    return spark.read.jdbc(url, f"({query}) existing_keys", properties=properties or {})


def rows_to_export(rows: DataFrame, held: DataFrame) -> DataFrame:
    """The audit rows whose (city, recorded_at) is not among the keys held."""
    return rows.select(*AUDIT_COLUMNS).join(held, ["city", "recorded_at"], "left_anti").select(*AUDIT_COLUMNS)


def export_new_rows(rows: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int = 4) -> DataFrame:
    """Append the rows whose key the database lacks; return what was written.

    ``partitions`` bounds the number of concurrent JDBC connections.
    """
    spark = rows.sparkSession
    bounds = rows.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if bounds[0] is None:
        return rows.limit(0)
    held = existing_keys(spark, url, table, bounds[0], bounds[1], properties)
    # Written first: once the database holds these rows, comparing again would find none new.
    path = os.path.join(new_work_dir(spark, "export"), "new_rows.parquet")
    rows_to_export(rows, held).write.parquet(path)
    new = spark.read.parquet(path)
    new.repartition(partitions).write.jdbc(url, table, mode="append", properties=properties or {})
    return new
