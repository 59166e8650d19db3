"""Last-write-wins deduplication of versioned rows.

The analytic store is append-only: every fetch appends its hours again, so one
``(city, recorded_at)`` key holds many versions.  ``latest_by_key`` keeps, per key,
the row with the greatest version column, whole row, as a background merge of a
replacing table would.

Plan: rows are shuffled by key, then ``row_number() = 1`` over a window partitioned by
the key.  Trimming versions before the shuffle would save little, since rows are stored
as they were fetched and a file rarely holds an hour twice, but each task would have to
sort all rows of the files it reads.  After the shuffle, tasks are of even size whatever
the files look like, and a key with very many versions is sorted on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.sources.schemas import MEASURES

KEYS = ("city", "recorded_at")
VERSION = "ingested_at"
# Among rows sharing the newest version, the first in ascending order of these
# columns wins; NULL and NaN sort last.  Identity columns close the order so
# the choice never depends on row order.
TIE_BREAK = (*MEASURES, "weather_code", "country", "latitude", "longitude")


def version_order(version: str = VERSION, tie_break=TIE_BREAK) -> list[Column]:
    """Preference order of versions of one key: newest first, then the tie-break."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def latest_by_key(
    df: DataFrame,
    keys=KEYS,
    version: str = VERSION,
    tie_break=TIE_BREAK,
    together=None,
) -> DataFrame:
    """Newest version of every key, whole row; rows with a NULL key are dropped.

    With ``together``, the first few of ``keys``, rows that agree in these are left in one task,
    sorted by all keys.  A window over them then needs no shuffle or sort of its own.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    # Led by a number that hardly two keys share, the sort seldom has to compare texts.
    sorted_by = keys if together else (F.xxhash64(*keys), *keys)
    w = Window.partitionBy(*sorted_by).orderBy(*version_order(version, tie_break))
    return (
        df.where(not_null)
        .repartition(*(together or keys))
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
