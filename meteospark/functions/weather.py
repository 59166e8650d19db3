"""Weather-specific column expressions: code labels, calendar parts, heat index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather code -> label.  Codes listed as (low, high) inclusive ranges.  Every code
# not covered, NULL included, is labelled UNKNOWN.
CODE_LABELS = [
    ((0, 0), "Clear Sky"),
    ((1, 3), "Partly Cloudy"),
    ((45, 45), "Foggy"),
    ((48, 48), "Foggy"),
    ((51, 67), "Drizzle / Rain"),
    ((71, 77), "Snow"),
    ((80, 82), "Rain Showers"),
    ((95, 99), "Thunderstorm"),
]
UNKNOWN = "Unknown"
# All labels the staging view can produce, ``Unknown`` included.
LABELS = sorted({label for _, label in CODE_LABELS} | {UNKNOWN})


def describe_code(code: Column | str) -> Column:
    """Label of a WMO weather code; ``Unknown`` for NULL and unmapped codes."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for (low, high), label in CODE_LABELS:
        cond = code == low if low == high else code.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def iso_day_of_week(ts: Column | str) -> Column:
    """ISO weekday, Monday = 1 .. Sunday = 7 (``dayofweek`` would give Sunday = 1)."""
    return (F.weekday(ts) + 1).cast("int")


def calendar_parts(ts: str = "recorded_at") -> dict[str, Column]:
    """Date, hour, ISO weekday, month and year of a naive local timestamp."""
    return {
        "record_date": F.to_date(F.col(ts)),
        "record_hour": F.hour(ts).cast("int"),
        "day_of_week": iso_day_of_week(ts),
        "record_month": F.month(ts).cast("int"),
        "record_year": F.year(ts).cast("int"),
    }


def year_month(ts: Column | str) -> Column:
    """Month partition key ``yyyymm`` of a timestamp or date; NULL when it is NULL."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def iso_week_parts(day: Column | str) -> dict[str, Column]:
    """ISO week-numbering year, ISO week and the Monday that starts the week."""
    day = F.col(day) if isinstance(day, str) else day
    return {
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day).cast("int"),
        "iso_week": F.weekofyear(day).cast("int"),
        "week_start_date": F.trunc(day, "week"),
    }


def heat_index(temp_c: Column | str, humidity_pct: Column | str) -> Column:
    """Steadman's apparent temperature without its wind term, from daily means.

    ``T + 0.33 * e - 4.0`` where ``e`` is the water vapour pressure in hPa,
    ``(H / 100) * 6.105 * exp(17.27 * T / (237.7 + T))``.  NULL if either input is,
    or at -237.7 degrees, where the pressure formula has no value.
    """
    t = F.col(temp_c) if isinstance(temp_c, str) else temp_c
    h = F.col(humidity_pct) if isinstance(humidity_pct, str) else humidity_pct
    return t + F.lit(0.33) * (h / F.lit(100.0)) * F.lit(6.105) * F.exp(
        F.try_divide(F.lit(17.27) * t, F.lit(237.7) + t)
    ) - F.lit(4.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def dominant_label(c: Column | str, labels=None) -> Column:
    """Aggregate: the most frequent value of ``c``, ties to the alphabetically first.

    With the label set known (``labels``, default the weather labels), the counts are
    one ``count_if`` per label, which Spark aggregates with fixed-width buffers in a
    plain hash aggregate, and the winner is the greatest (count, -rank, label) struct.
    This avoids the object-hash aggregate of ``mode``, which falls back to sorting
    once a task holds many groups.  NULL when ``c`` has no value in the group.  Every
    value of ``c`` must be in ``labels``.
    """
    c = F.col(c) if isinstance(c, str) else c
    ordered = sorted(LABELS if labels is None else labels)
    candidates = [
        F.struct(F.count_if(c == F.lit(label)).alias("n"), F.lit(-rank).alias("rank"), F.lit(label).alias("label"))
        for rank, label in enumerate(ordered)
    ]
    return F.when(F.count(c) > 0, F.greatest(*candidates)["label"])


def ntz_literal(value) -> Column:
    """A naive ``datetime`` as a ``timestamp_ntz`` literal, independent of any time zone.

    ``F.lit`` of a naive datetime goes through the Python process's local zone, so it is
    built from its ISO text instead.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
