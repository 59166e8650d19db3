"""Declarative data checks and the source-freshness rule.

A check counts failures; it passes at zero.  Checks report and do not gate: the
caller decides whether a failing report should stop anything.

* ``not_null``: rows where the column is NULL.
* ``accepted_values``: distinct non-NULL values outside the list.
* ``unique_combination``: key groups that occur more than once.

All ``not_null`` and ``accepted_values`` checks of one table run as a single
aggregation over it; each uniqueness check is one grouped aggregation with map-side
partial counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.functions.severity import ALERT_LEVELS
from meteospark.functions.weather import LABELS, ntz_literal

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Check:
    table: str
    kind: str  # not_null | accepted_values | unique_combination
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", (c,)) for c in cols]


# The 22 declared checks over staging and the four marts.
DEFAULT_CHECKS: tuple[Check, ...] = (
    *_nn("stg_weather", "city", "recorded_at", "weather_description"),
    Check("stg_weather", "accepted_values", ("weather_description",), tuple(LABELS)),
    *_nn("mart_daily_weather_summary", "city", "record_date", "avg_temp_c", "hourly_records_count"),
    Check("mart_daily_weather_summary", "unique_combination", ("city", "record_date")),
    *_nn("mart_city_weather_profile", "city", "country", "overall_avg_temp_c"),
    Check("mart_city_weather_profile", "unique_combination", ("city", "country")),
    *_nn("mart_extreme_weather_events", "city", "record_date", "severity_score", "severity_level"),
    Check("mart_extreme_weather_events", "accepted_values", ("severity_level",), tuple(ALERT_LEVELS)),
    *_nn("mart_weekly_weather_trends", "city", "week_start_date", "avg_temp_c"),
    Check("mart_weekly_weather_trends", "unique_combination", ("city", "week_start_date")),
)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row: the number of distinct non-NULL values of ``column`` outside ``values``."""
    c = F.col(column)
    return df.agg(F.count_distinct(F.when(~c.isin(list(values)), c)).alias("failures"))


def unique_combination(df: DataFrame, columns) -> DataFrame:
    """One row: the number of key groups of ``columns`` that occur more than once."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") > 1).alias("failures"))


def _status(failures):
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def run_checks(tables: dict[str, DataFrame], checks=DEFAULT_CHECKS) -> DataFrame:
    """Run ``checks`` against ``tables`` (name -> DataFrame); one report row per check."""
    parts = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.table, []).append(chk)
    for table, table_checks in by_table.items():
        df = tables[table]
        column_checks = [c for c in table_checks if c.kind in ("not_null", "accepted_values")]
        if column_checks:
            aggs = []
            for i, chk in enumerate(column_checks):
                col = F.col(chk.columns[0])
                if chk.kind == "not_null":
                    aggs.append(F.count_if(col.isNull()).alias(f"f{i}"))
                else:
                    aggs.append(F.count_distinct(F.when(~col.isin(list(chk.values)), col)).alias(f"f{i}"))
            wide = df.agg(*aggs)
            rows = F.array(
                *[
                    F.struct(
                        F.lit(chk.table).alias("table_name"),
                        F.lit(chk.kind).alias("check_name"),
                        F.lit(chk.columns_text).alias("columns"),
                        F.col(f"f{i}").cast("bigint").alias("failures"),
                    )
                    for i, chk in enumerate(column_checks)
                ]
            )
            parts.append(wide.select(F.inline(rows)))
        for chk in table_checks:
            if chk.kind == "unique_combination":
                parts.append(
                    unique_combination(df, chk.columns).select(
                        F.lit(chk.table).alias("table_name"),
                        F.lit(chk.kind).alias("check_name"),
                        F.lit(chk.columns_text).alias("columns"),
                        F.col("failures").cast("bigint").alias("failures"),
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", _status(F.col("failures"))).select(*REPORT_SCHEMA.fieldNames())


WARN_AFTER_SECONDS = 25 * 3600
ERROR_AFTER_SECONDS = 49 * 3600


def freshness(
    df: DataFrame,
    as_of: dt.datetime,
    column: str = "ingested_at",
    warn_after: int = WARN_AFTER_SECONDS,
    error_after: int = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """One row: newest ``column``, its age in whole seconds at ``as_of``, and a status.

    ``pass`` up to ``warn_after`` seconds, ``warn`` up to ``error_after``, ``error``
    beyond it or when the table is empty.  ``as_of`` is a naive UTC timestamp passed
    in; the clock is never read.
    """
    newest = df.agg(F.max(column).alias("newest_ingested_at"))
    age = F.timestamp_diff("SECOND", F.col("newest_ingested_at"), ntz_literal(as_of))
    return newest.select(
        "newest_ingested_at",
        age.cast("bigint").alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") <= warn_after, F.lit("pass"))
        .when(F.col("age_seconds") <= error_after, F.lit("warn"))
        .otherwise(F.lit("error")),
    )


def freshness_as_check(fresh: DataFrame, table: str = "raw_weather", column: str = "ingested_at") -> DataFrame:
    """The freshness row in the check-report shape: failures 0 on pass, else 1."""
    return fresh.select(
        F.lit(table).alias("table_name"),
        F.lit("freshness").alias("check_name"),
        F.lit(column).alias("columns"),
        F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("failures"),
        F.col("status"),
    )
