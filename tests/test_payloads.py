"""Payload validation reasons, parsing, and audit conformance on invented responses.

All bodies, places and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from meteospark.sources import payloads as P
from meteospark.sources.schemas import API_PAYLOADS, LOCATIONS

FETCHED = dt.datetime(2024, 8, 1, 6, 0)


def body(times, temps, hums=None, precs=None, winds=None, codes=None, order=None, raw_numbers=None):
    n = len(times)
    hourly = {
        "time": times,
        "temperature_2m": temps,
        "relative_humidity_2m": hums if hums is not None else [50] * n,
        "precipitation": precs if precs is not None else [0.0] * n,
        "wind_speed_10m": winds if winds is not None else [5.0] * n,
        "weathercode": codes if codes is not None else [0] * n,
    }
    if order:
        hourly = {k: hourly[k] for k in order}
    text = json.dumps({"latitude": 9.9, "longitude": 9.9, "hourly": hourly})
    for token, value in (raw_numbers or {}).items():
        text = text.replace(token, value)
    return text


T2 = ["2024-07-02T00:00", "2024-07-02T01:00"]

# (payload_id, location_id, http_status, error, body, expected reason)
CASES = [
    (101, 1, 200, None, body(T2, [1.0, 2.0], codes=[3.5, 3]), "invalid_json"),
    (102, 1, 200, None, body(T2, [1.0, 2.0], codes=[3_000_000_000, 3]), "invalid_json"),
    (103, 1, 200, None, body(T2, [1.0, 77.7], raw_numbers={"77.7": "Infinity"}), "invalid_json"),
    (104, 1, 200, None, body(T2, [1.0, "-Infinity"]), "invalid_json"),
    (105, 1, 200, None, body(T2, [1.0, 2.0], winds=["NaN", 1.0]), "invalid_json"),
    (106, 1, 200, None, body(T2, [1.0, 2.0]).replace('{"latitude"', '{"note": "NaN", "latitude"'), None),
    (1, 1, 200, None, body(T2, [20.5, None]), None),
    (2, 99, 200, None, body(T2, [20.5, 21.0]), "unknown_location"),
    (3, 1, None, "read timed out", None, "transport_error"),
    (4, 1, 429, "too many requests", '{"error":true}', "http_error"),
    (5, 1, 200, None, '{"hourly": {"time": ["2024-07-02T00:00"]', "invalid_json"),
    (6, 1, 200, None, "[1, 2, 3]", "invalid_json"),
    (7, 1, 200, None, None, "invalid_json"),
    (8, 1, 200, None, '{"latitude": 1.0, "hourly_error": "rejected"}', "missing_hourly"),
    (9, 1, 200, None, '{"hourly": "none"}', "missing_hourly"),
    (10, 1, 200, None, json.dumps({"hourly": {"time": T2, "temperature_2m": [1, 2]}}), "missing_hourly"),
    (11, 1, 200, None, body(T2, [1.0]), "unequal_lengths"),
    (12, 1, 200, None, body(["2024-07-02T00:00", "2024-07-02 01:00"], [1.0, 2.0]), "bad_time"),
    (13, 1, 200, None, body(["2024-02-30T00:00"], [1.0]), "bad_time"),
    (14, 1, 200, None, body([], []), None),
    # NaN tokens in numeric arrays, including the weather code, and reordered members.
    (15, 2, 200, None, body(T2, [-999.5, 1.0], codes=[-777.5, 3],
                            order=["weathercode", "time", "precipitation", "wind_speed_10m",
                                   "relative_humidity_2m", "temperature_2m"],
                            raw_numbers={"-999.5": "NaN", "-777.5": "NaN"}), None),
    # The same response fetched again later under a new id.
    (16, 1, 200, None, body(T2, [20.5, None]), None),
    (17, 1, 200, None, json.dumps({"hourly": {"time": T2, "temperature_2m": [1, 2], "relative_humidity_2m": [1, 2],
                                              "precipitation": [0, 0], "wind_speed_10m": None, "weathercode": [0, 0]}}),
     "missing_hourly"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [
        (pid, loc, dt.date(2024, 7, 2), dt.date(2024, 7, 2), "Africa/Nairobi",
         FETCHED + dt.timedelta(minutes=pid), status, err, b)
        for pid, loc, status, err, b, _ in CASES
    ]
    payloads = spark.createDataFrame(rows, API_PAYLOADS)
    locations = spark.createDataFrame(
        [
            (1, "Alpha ", "Testland", 1.5, 2.5, "UTC", None, True, dt.date(2024, 1, 1)),
            (2, "beta", "Testland", -1.25, 3.0, "UTC", 10.0, True, dt.date(2024, 1, 1)),
        ],
        LOCATIONS,
    )
    return P.classify(payloads, locations, 3).cache()


def test_reasons(classified):
    got = {r.payload_id: r.reason for r in classified.select("payload_id", "reason").collect()}
    assert got == {pid: reason for pid, _, _, _, _, reason in CASES}


def test_rejected_rows_copy_status_and_error(classified):
    rej = {r.payload_id: r for r in P.rejected_payloads(classified).collect()}
    assert rej[3].http_status is None and rej[3].error == "read timed out"
    assert rej[4].http_status == 429 and rej[4].error == "too many requests"
    assert 1 not in rej and 14 not in rej


def test_parse(classified):
    rows = P.parse_payloads(classified).orderBy("payload_id", "position").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.payload_id, []).append(r)
    assert sorted(by_id) == [1, 15, 16, 106]  # empty arrays give no rows and no rejection
    first = by_id[1]
    assert [r.position for r in first] == [0, 1]
    assert first[0].recorded_at == dt.datetime(2024, 7, 2, 0, 0)
    assert (first[0].temperature_c, first[1].temperature_c) == (20.5, None)
    assert first[0].city == "Alpha " and first[0].latitude == 1.5  # configured, not the body's
    assert first[0].ingested_at == FETCHED + dt.timedelta(minutes=1)
    nan_row = by_id[15][0]
    assert nan_row.temperature_c is None and nan_row.weather_code is None
    assert by_id[15][1].weather_code == 3 and by_id[15][1].humidity_pct == 50.0
    assert [r.temperature_c for r in by_id[16]] == [20.5, None]  # repeated response, own rows
