"""Random observation sets against a plain-Python daily summary with exact arithmetic.

The reference implementation below keeps the newest version per key by sorting in
Python, computes means with ``Fraction`` and rounds half to even with ``round``; it
shares no code with the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteospark.functions.weather import CODE_LABELS, UNKNOWN
from meteospark.plans import models
from meteospark.sources.schemas import OBSERVATIONS

CITIES = ["Alpha", "alpha", "Beta "]
CODES = [None, 0, 2, 45, 46, 61, 85, 95]
measure = st.one_of(st.none(), st.just(float("nan")), st.integers(-300, 600).map(lambda v: v / 10))
row = st.tuples(
    st.sampled_from(CITIES),
    st.integers(0, 2),  # day offset
    st.integers(0, 3),  # hour
    measure, measure, measure, measure,
    st.sampled_from(CODES),
    st.integers(0, 3),  # version
)


def label(code):
    if code is None:
        return UNKNOWN
    for (lo, hi), name in CODE_LABELS:
        if lo <= code <= hi:
            return name
    return UNKNOWN


def sort_key(v):
    # Ascending, NaN after numbers, NULL last.
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def q(v):
    return round(Fraction(v) * 1000) if v is not None else None


def mean2(vals):
    vals = [q(v) for v in vals if v is not None]
    if not vals:
        return None
    return round(Fraction(sum(vals), len(vals) * 10)) / 100 + 0.0


def expected_daily(rows):
    best = {}
    for r in rows:
        key = (r[0], r[4])
        order = (-r[10].timestamp(), *[sort_key(x) for x in r[5:10]])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    days = defaultdict(list)
    for _, r in best.values():
        days[(r[0], r[1], r[4].date())].append(r)
    out = {}
    for (city, country, day), rs in days.items():
        temps = [clean(r[5]) for r in rs]
        hums = [clean(r[6]) for r in rs]
        precs = [clean(r[7]) for r in rs]
        winds = [clean(r[8]) for r in rs]
        counts = Counter(label(r[9]) for r in rs)
        top = max(counts.values())
        known_t = [q(t) for t in temps if t is not None]
        known_p = [q(p) for p in precs if p is not None]
        out[(city, day)] = {
            "avg_temp_c": mean2(temps),
            "min_temp_c": round(Fraction(min(known_t), 10)) / 100 + 0.0 if known_t else None,
            "avg_humidity_pct": mean2(hums),
            "total_precipitation_mm": sum(known_p) / 1000 + 0.0 if known_p else None,
            "avg_wind_speed_kmh": mean2(winds),
            "dominant_weather": min(lbl for lbl, n in counts.items() if n == top),
            "hourly_records_count": len(rs),
        }
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_daily_summary_matches_exact_python(spark, drawn):
    base = dt.datetime(2024, 7, 1)
    rows = [
        (city, "Testland", 0.0, 0.0, base + dt.timedelta(days=d, hours=h), t, hu, p, w, code,
         dt.datetime(2024, 8, 1) + dt.timedelta(hours=v))
        for city, d, h, t, hu, p, w, code, v in drawn
    ]
    got = {
        (r.city, r.record_date): r
        for r in models.daily_summary(models.stage(spark.createDataFrame(rows, OBSERVATIONS))).collect()
    }
    want = expected_daily(rows)
    assert set(got) == set(want)
    for key, fields in want.items():
        for name, value in fields.items():
            assert getattr(got[key], name) == value, (key, name, getattr(got[key], name), value)
