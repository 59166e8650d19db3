"""Exact means and sums with round-half-to-even results.

Summing doubles gives an order-dependent result, so the last digit of a rounded mean
can change with partitioning, and a mean that sits exactly on a tie (22.125) may be
stored as 22.124999... or 22.125000...1.  Instead every measurement is quantised to
thousandths as a ``bigint``; sums of those are exact in any order, and the single
division at the end lands exactly on ties, which ``rint`` sends to even.

All helpers return doubles and add ``0.0`` so that ``-0.0`` never appears.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_DIGITS = 3  # measurements are quantised to thousandths before aggregation
SCALE = 10**SCALE_DIGITS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantized(c: Column | str) -> Column:
    """``c`` rounded half to even to thousandths, as a ``bigint``; NULL and NaN give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), F.rint(c * F.lit(float(SCALE)))).try_cast("bigint")


def round_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even to ``digits`` places."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def scaled_to_double(scaled: Column, digits: int) -> Column:
    """A thousandths ``bigint`` expression as a double rounded to ``digits`` places."""
    if digits >= SCALE_DIGITS:
        return scaled.cast("double") / F.lit(float(SCALE)) + F.lit(0.0)
    step = float(10 ** (SCALE_DIGITS - digits))
    return F.rint(scaled.cast("double") / F.lit(step)) / F.lit(float(10**digits)) + F.lit(0.0)


def rounded_mean(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half to even."""
    q = quantized(c)
    denominator = F.count(q) * F.lit(10 ** (SCALE_DIGITS - digits))
    return (
        F.rint(F.sum(q).cast("double") / F.when(denominator > 0, denominator).cast("double"))
        / F.lit(float(10**digits))
        + F.lit(0.0)
    )


def rounded_sum(c: Column | str, digits: int = 3) -> Column:
    """Aggregate: exact sum of the non-NULL values, rounded half to even; NULL if none."""
    return scaled_to_double(F.sum(quantized(c)), digits)


def rounded_min(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: minimum, rounded half to even."""
    return scaled_to_double(F.min(quantized(c)), digits)


def rounded_max(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: maximum, rounded half to even."""
    return scaled_to_double(F.max(quantized(c)), digits)


def window_rounded_mean(c: Column | str, window, digits: int = 2) -> Column:
    """Exact mean of the non-NULL values in a window frame, rounded half to even."""
    q = quantized(c)
    denominator = F.count(q).over(window) * F.lit(10 ** (SCALE_DIGITS - digits))
    return (
        F.rint(
            F.sum(q).over(window).cast("double")
            / F.when(denominator > 0, denominator).cast("double")
        )
        / F.lit(float(10**digits))
        + F.lit(0.0)
    )


def share_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half to even; exact on ties for integer inputs."""
    factor = float(10**digits)
    return (
        F.rint(part.cast("double") * F.lit(100.0 * factor) / F.when(whole > 0, whole).cast("double"))
        / F.lit(factor)
        + F.lit(0.0)
    )


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """``c`` as ``decimal(precision, scale)``, rounded half away from zero.

    The double is read at its shortest decimal form, so 1.005 becomes 1.01.  NULL when
    the value is NULL or NaN or does not fit the type after rounding.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def fits_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """True when ``c`` is NULL or converts to ``decimal(precision, scale)``."""
    c = _col(c)
    return c.isNull() | to_decimal(c, precision, scale).isNotNull()
