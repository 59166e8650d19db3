"""Extreme-weather flags, severity score and level for daily rows.

Rules are data: a list of :class:`FlagRule` with a column, a comparison and a
threshold.  The defaults are the seven thresholds of the extreme-weather mart; a
caller can pass other rules without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FlagRule:
    """``name`` is true when ``column <op> value``; NULL when the column is NULL."""

    name: str
    column: str
    op: str  # one of ">", "<", "="
    value: object
    count_name: str  # name of the per-level day count in severity_level_counts

    def expr(self) -> Column:
        c = F.col(self.column)
        v = F.lit(self.value)
        if self.op == ">":
            return c > v
        if self.op == "<":
            return c < v
        if self.op == "=":
            return c == v
        raise ValueError(f"unsupported comparison {self.op!r}")


# The seven default rules: strict comparisons on the rounded daily figures.
DEFAULT_RULES = (
    FlagRule("is_heatwave", "max_temp_c", ">", 35, "heatwave_days"),
    FlagRule("is_cold_snap", "min_temp_c", "<", 10, "cold_snap_days"),
    FlagRule("is_heavy_rain", "total_precipitation_mm", ">", 20, "heavy_rain_days"),
    FlagRule("is_extreme_rain", "total_precipitation_mm", ">", 50, "extreme_rain_days"),
    FlagRule("is_high_wind", "avg_wind_speed_kmh", ">", 40, "high_wind_days"),
    FlagRule("is_storm_day", "dominant_weather", "=", "Thunderstorm", "storm_days"),
    FlagRule("is_high_humidity", "avg_humidity_pct", ">", 85, "humid_days"),
)

# Score -> level: 1 Advisory, 2 Watch, 3 or more Warning; 0 is Normal.
LEVEL_ADVISORY = "Advisory"
LEVEL_WATCH = "Watch"
LEVEL_WARNING = "Warning"
LEVEL_NORMAL = "Normal"
ALERT_LEVELS = [LEVEL_ADVISORY, LEVEL_WATCH, LEVEL_WARNING]


def flag_columns(rules=DEFAULT_RULES, null_as_false: bool = False) -> dict[str, Column]:
    """One boolean column per rule.  A NULL input gives NULL, or false if asked."""
    out = {}
    for rule in rules:
        e = rule.expr()
        out[rule.name] = F.coalesce(e, F.lit(False)) if null_as_false else e
    return out


def severity_score(rules=DEFAULT_RULES) -> Column:
    """Number of true flags; NULL when any flag is NULL (NULL propagates through +)."""
    total = None
    for rule in rules:
        term = F.col(rule.name).cast("int")
        total = term if total is None else total + term
    return total.cast("int")


def flags_known(rules=DEFAULT_RULES) -> Column:
    """Number of flags that are not NULL."""
    total = None
    for rule in rules:
        term = F.col(rule.name).isNotNull().cast("int")
        total = term if total is None else total + term
    return total.cast("int")


def severity_level(score: Column | str = "severity_score", with_normal: bool = False) -> Column:
    """Level of a score: Advisory 1, Watch 2, Warning 3+.  0 is Normal only if asked."""
    s = F.col(score) if isinstance(score, str) else score
    level = (
        F.when(s >= 3, F.lit(LEVEL_WARNING))
        .when(s == 2, F.lit(LEVEL_WATCH))
        .when(s == 1, F.lit(LEVEL_ADVISORY))
    )
    if with_normal:
        level = level.when(s == 0, F.lit(LEVEL_NORMAL))
    return level
