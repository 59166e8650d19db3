"""Month-partitioned Parquet stores: append, read, restore and compaction.

A store is a folder of Parquet files in ``year_month=yyyymm`` sub-folders, sorted by
``(city, recorded_at)`` inside each file so row-group statistics prune key ranges.
It may sit on top of a read-only *base* table (for example a table exported by an
older system); reads return the union of both, writes go to the folder only.

Writes range-partition by ``(year_month, city, recorded_at, ingested_at)``: every task
writes a contiguous key range, so one busy month, place or even hour is spread over
many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.functions.weather import ntz_literal, year_month
from meteospark.operators.dedup import latest_by_key
from meteospark.sources import files
from meteospark.sources.schemas import AUDIT_ROWS, OBSERVATIONS

PARTITION = "year_month"
SORT_KEYS = ["city", "recorded_at"]
#: Endings of the files, beside a store's folder, that say how far it has taken in its base table.
BASE_BEGUN, BASE_TAKEN = "_base_begun", "_base_taken"


def with_year_month(df: DataFrame, ts: str = "recorded_at") -> DataFrame:
    """Adds ``year_month`` = year * 100 + month of ``ts``; NULL when ``ts`` is NULL."""
    return df.withColumn(PARTITION, year_month(ts))


def _write_sorted(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows in month folders, each task holding a contiguous key range.

    A range partitioner sends equal range keys to one task, so the keys go beyond the
    hour: the version (``ingested_at``) splits the many versions of a busy hour, and the
    input partition splits exact copies of one row.  Both are fixed for a given input,
    so a retried task writes the same rows.
    """
    spread = rows.withColumn("_input_part", F.spark_partition_id())
    (
        spread.repartitionByRange(PARTITION, *SORT_KEYS, "ingested_at", "_input_part")
        .sortWithinPartitions(PARTITION, *SORT_KEYS, "ingested_at")
        .drop("_input_part")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def _months(spark: SparkSession, path: str) -> list[int | None]:
    """The months that a store folder holds; None stands for rows without a time."""
    names = [n.partition("=")[2] for n, _, _ in files.children(spark, path) if n.startswith(PARTITION + "=")]
    return [None if n == "__HIVE_DEFAULT_PARTITION__" else int(n) for n in names]


class Store:
    """A month-partitioned Parquet table at ``path``, optionally over a ``base`` table.

    Once the store has taken in its base, the base is no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.base = None if base is not None and files.exists(spark, path + BASE_TAKEN) else base

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def ensure(self) -> Store:
        """Create the store folder if it does not exist yet."""
        files.make_folder(self.spark, self.path)
        return self

    def _folder(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(PARTITION, T.IntegerType())])
        if not _months(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def read(self) -> DataFrame:
        """Whole content with ``year_month``: the base table plus everything appended."""
        own = self._folder().select(*self.columns, PARTITION)
        if self.base is None:
            return own
        return with_year_month(self.base.select(*self.columns)).unionByName(own)

    def read_months(self, months: list[int]) -> DataFrame:
        """Content of the given months only.

        The month list prunes the store's folders; the equivalent ``recorded_at`` range
        lets Parquet row-group statistics skip most of an unpartitioned base table.
        """
        lo, hi = min(months), max(months)
        first = dt.datetime(lo // 100, lo % 100, 1)
        after = dt.datetime(hi // 100 + (hi % 100) // 12, hi % 100 % 12 + 1, 1)
        in_range = (F.col("recorded_at") >= ntz_literal(first)) & (
            F.col("recorded_at") < ntz_literal(after)
        )
        return self.read().where(in_range & F.col(PARTITION).isin(months))

    def append(self, df: DataFrame) -> None:
        """Append rows (with the store's columns) in month folders, sorted by key."""
        _write_sorted(with_year_month(df.select(*self.columns)), self.path, "append")

    def take_in_base(self) -> Store:
        """Add the base table's rows to the store's own, once, so that all can be rewritten."""
        if self.base is not None:
            rows = self.base.select(*self.columns)
            if not files.create(self.spark, self.path + BASE_BEGUN):
                # An earlier attempt stopped, perhaps after it had added the rows.
                rows = rows.exceptAll(self._folder().select(*self.columns))
            self.ensure().append(rows)
            files.create(self.spark, self.path + BASE_TAKEN)
            self.base = None
        return self


def analytic_store(spark: SparkSession, path: str, base: DataFrame | None = None) -> Store:
    return Store(spark, path, OBSERVATIONS, base)


def audit_store(spark: SparkSession, path: str, base: DataFrame | None = None) -> Store:
    return Store(spark, path, AUDIT_ROWS, base)


def append_observations(store: Store, batch: DataFrame) -> DataFrame:
    """Append every batch row to the analytic store; return the store's new content."""
    store.ensure().append(batch)
    return store.read()


def restore_from_audit(audit: DataFrame) -> DataFrame:
    """Analytic-store rows rebuilt from the audit store: decimals become doubles."""
    decimals = ["latitude", "longitude", "temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    rows = audit.select(
        *[F.col(c).cast("double").alias(c) if c in decimals else F.col(c) for c in OBSERVATIONS.fieldNames()]
    )
    return with_year_month(rows)


def compacted(rows: DataFrame) -> DataFrame:
    """Newest version per key; rows with a NULL key cannot be keyed and stay as they are."""
    keyed = rows.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
    unkeyed = rows.where(F.col("city").isNull() | F.col("recorded_at").isNull())
    return latest_by_key(keyed).unionByName(unkeyed)


def _complete_copies(spark: SparkSession, work_dir: str) -> dict[str, tuple[int, str]]:
    """The newest whole copy of each month in ``work_dir`` that isn't swapped in: its time of change and name."""
    copies = {}
    for name, _, changed in files.children(spark, work_dir):
        label = name.removeprefix("month=").partition("-")[0]
        copy = os.path.join(work_dir, name)
        if files.exists(spark, os.path.join(copy, "_COPY_COMPLETE")) and not files.exists(spark, os.path.join(copy, "_SWAPPED_IN")):
            copies[label] = max(copies.get(label, (0, "")), (changed, name))
    return copies


def lost_months(store: Store, work_dir: str) -> set[int | None]:
    """Months whose folder is gone because a rewrite stopped while it swapped in their copy."""
    copies = {None if c == "null" else int(c) for c in _complete_copies(store.spark, work_dir)}
    return copies - set(_months(store.spark, store.path))


def compact(
    store: Store, work_dir: str, months: list[int | None] | None = None, change: Callable[[DataFrame], DataFrame] = compacted
) -> DataFrame:
    """Rewrite months (all by default), keeping the newest version of each key.

    Another ``change`` of a month's rows can take the place of that; it needs a ``work_dir`` of
    its own.

    Each month is first written whole to a folder of ``work_dir`` that is named for the
    files it was made from, then swapped in with a dynamic partition overwrite that
    replaces only that month's folder.  After a stop, a complete copy is used again only if
    the month still has those files or, stopped in the middle of the swap, none at all;
    anything appended since leads to a new copy.  After the swap a copy is of no more use: one
    made by this call is removed and one left by an earlier call is marked, so a month that is
    removed from the store later stays away.  Compacting twice equals compacting once.

    A store over a base table can't be compacted, since the base can't be rewritten: let it
    take in the base first.
    """
    if store.base is not None:
        raise ValueError("a store over a base table can't be compacted; let it take in the base first")
    spark = store.spark
    full = T.StructType([*store.schema.fields, T.StructField(PARTITION, T.IntegerType())])
    copies = _complete_copies(spark, work_dir)
    held = {"null" if m is None else str(m): m for m in _months(spark, store.path)}
    lost = {k: None if k == "null" else int(k) for k in copies if k not in held}
    for label, month in sorted((held | lost).items()):
        if months is not None and month not in months:
            continue
        folder = f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
        listing = repr(files.children(spark, os.path.join(store.path, folder)))
        name = copies[label][1] if label in lost else f"month={label}-{zlib.crc32(listing.encode()):08x}"
        copy, marker = os.path.join(work_dir, name), os.path.join(work_dir, name, "_COPY_COMPLETE")
        made_here = not files.exists(spark, marker)
        if made_here:
            cond = F.col(PARTITION).isNull() if month is None else F.col(PARTITION) == month
            change(store.read().where(cond)).write.mode("overwrite").parquet(copy)
            files.create(spark, marker)
        _write_sorted(spark.read.schema(full).parquet(copy), store.path, "overwrite")
        if made_here:
            files.remove_folder(spark, copy)
        else:
            files.create(spark, os.path.join(copy, "_SWAPPED_IN"))
    return store.read()


def compact_months(store: Store, work_dir: str, months: list[int] | None = None) -> DataFrame:
    """Compact those of ``months`` (all by default) that hold superseded rows; report per month.

    One row per month of the store: its rows before and after, and whether it was rewritten.
    Months without superseded rows, other months and rows without a time keep their files.
    A swap that an earlier run left half done, with the month's folder gone, is finished first.
    """
    spark = store.spark
    gone = {int(c) for c in _complete_copies(spark, work_dir) if c != "null"} - set(_months(spark, store.path))
    if gone:
        compact(store, work_dir, sorted(gone))
    keyed = F.col("city").isNotNull() & F.col("recorded_at").isNotNull()
    per_hour = store.read().groupBy(PARTITION, "city", "recorded_at").agg(F.count("*").alias("n"))
    # A few numbers for each month; the number of months doesn't depend on the rows.
    sizes = per_hour.groupBy(PARTITION).agg(
        F.sum("n").alias("rows_before"), F.sum(F.when(keyed, F.col("n") - 1).otherwise(0)).alias("superseded")
    ).collect()
    chosen = [r[PARTITION] for r in sizes if r.superseded and (months is None or r[PARTITION] in months)]
    if chosen:
        compact(store, work_dir, chosen)
    before = spark.createDataFrame([(r[PARTITION], r.rows_before) for r in sizes], f"{PARTITION} int, rows_before bigint")
    after = store.read().groupBy(F.col(PARTITION).alias("month")).agg(F.count("*").alias("rows_after"))
    return before.join(after, F.col(PARTITION).eqNullSafe(F.col("month"))).select(
        PARTITION, "rows_before", "rows_after", (F.col("rows_after") < F.col("rows_before")).alias("rewritten")
    )
