"""No stored row gets lost: odd minutes, session zones, repeated compaction, later runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meteospark import runs
from meteospark.operators.dedup import latest_by_key
from meteospark.operators.store import analytic_store, compact
from meteospark.sources.jdbc import rows_to_export
from meteospark.sources.payloads import classify
from meteospark.sources.schemas import API_PAYLOADS, LOCATIONS, OBSERVATIONS
from meteospark.sources.tables import read_table
from meteospark.streaming.live import LiveObservations


def observation(at: str, stored: str, temperature: float = 10.0, city: str = "Testville"):
    """A made-up observation."""
    return (city, "Testland", 1.0, 2.0, dt.datetime.fromisoformat(at), temperature, 50.0, 0.0, 5.0, 1, dt.datetime.fromisoformat(stored))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stream_keeps_half_hours_and_the_newest_version(spark, tmp_path, zone):
    rows = [
        observation("2024-03-10T10:00", "2024-03-10T02:50", 1.0),
        observation("2024-03-10T10:00", "2024-03-10T03:10", 2.0),
        observation("2024-03-10T10:30", "2024-03-10T02:50", 3.0),
    ]
    source = str(tmp_path / "rows")
    spark.createDataFrame(rows, OBSERVATIONS).write.parquet(source)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        live = LiveObservations(spark, f"file://{tmp_path}/work")
        live.run(spark.readStream.schema(OBSERVATIONS).parquet(source), state_partitions=2)
        assert sorted(r.temperature_c for r in live.latest_view().collect()) == [2.0, 3.0]
        assert [r.hourly_records_count for r in live.daily_view().collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_compact_append_compact_in_one_work_folder(spark, tmp_path):
    store = analytic_store(spark, f"file://{tmp_path}/store").ensure()
    work = f"file://{tmp_path}/copies"
    store.append(spark.createDataFrame([observation("2024-05-01T00:00", "2024-05-02T00:00", t) for t in (1.0, 1.0)], OBSERVATIONS))
    assert compact(store, work).count() == 1
    store.append(spark.createDataFrame([observation("2024-05-01T01:00", "2024-05-02T00:00"), observation("2024-06-01T01:00", "2024-06-02T00:00")], OBSERVATIONS))
    assert compact(store, work, months=[202405]).count() == 3
    assert compact(store, work).count() == 3
    over_base = analytic_store(spark, store.path, spark.createDataFrame([], OBSERVATIONS))
    with pytest.raises(ValueError):
        compact(over_base, work)


def test_second_ingest_into_the_same_stores_inserts_nothing(spark, small_root, tmp_path):
    first = runs.ingest_run(spark, small_root, store_dir=str(tmp_path)).groupBy().sum("audit_inserted").first()[0]
    second = runs.ingest_run(spark, small_root, store_dir=str(tmp_path)).groupBy().sum("audit_inserted").first()[0]
    assert first > 0 and second == 0


def test_json_is_read_strictly(spark):
    hourly = {"time": ["2024-05-01T00:00"], "temperature_2m": [1.0], "relative_humidity_2m": [1.0], "precipitation": [0.0], "wind_speed_10m": [1.0], "weathercode": [1]}
    good = json.dumps({"hourly": hourly})
    late = json.dumps({"hourly": hourly | {"time": ["2024-05-01T00:00\n"]}})
    bodies = {  # made-up bodies, some broken on purpose
        "\n" + good + "\r\n": None,
        good.replace("1.0", "NaN"): None,
        good.replace('"', "'"): "invalid_json",
        good + good: "invalid_json",
        good + ", {}": "invalid_json",
        good + " }": "invalid_json",
        late: "bad_time",
    }
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    rows = [{"payload_id": i, "location_id": 1, "start_date": day, "end_date": day, "timezone": "UTC", "fetched_at": at, "http_status": 200, "error": None, "body": b} for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame([tuple(r[c] for c in API_PAYLOADS.fieldNames()) for r in rows], API_PAYLOADS)
    place = {"location_id": 1, "city": "Testville", "country": "Testland", "latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "elevation_m": 1.0, "active": True, "added_on": day}
    places = spark.createDataFrame([tuple(place[c] for c in LOCATIONS.fieldNames())], LOCATIONS)
    found = {r.payload_id: r.reason for r in classify(payloads, places).collect()}
    assert found == dict(enumerate(bodies.values()))


def test_export_skips_keys_that_are_held(spark, small_root):
    audit = read_table(spark, small_root, "audit_rows")
    held = audit.where("id % 2 = 0").select("city", "recorded_at")
    assert rows_to_export(audit, held).count() == audit.count() - held.count()


def test_newest_versions_of_the_stream_match_the_batch(spark, odd_root, tmp_path):
    rows = read_table(spark, odd_root, "observations")
    source = str(tmp_path / "rows")
    rows.write.parquet(source)
    live = LiveObservations(spark, str(tmp_path / "work"))
    live.run(spark.readStream.schema(OBSERVATIONS).parquet(source))
    assert live.latest_view().exceptAll(latest_by_key(rows)).count() == 0
    assert live.latest_view().count() == latest_by_key(rows).count()


def test_only_months_with_superseded_rows_are_rewritten(spark, odd_root, tmp_path):
    rows = read_table(spark, odd_root, "observations")
    month = 202407
    report = {r.year_month: r for r in runs.compact_months(spark, odd_root, [month], str(tmp_path)).collect()}
    assert [m for m, r in report.items() if r.rewritten] == [month]
    assert sum(r.rows_before for r in report.values()) == rows.count()
    store = analytic_store(spark, str(tmp_path / "analytic_store"))
    assert latest_by_key(store.read().select(*rows.columns)).exceptAll(latest_by_key(rows)).count() == 0
    assert store.read().where("city is null").count() == rows.where("city is null").count()
    everything = runs.compact_months(spark, odd_root, None, str(tmp_path)).collect()
    assert any(r.rewritten for r in everything) and not any(r.rewritten for r in everything if r.year_month in (month, None))
    assert not any(r.rewritten for r in runs.compact_months(spark, odd_root, None, str(tmp_path)).collect())


def test_fetched_responses_reach_both_stores(spark, small_root, tmp_path):
    def transport(url, params, row):
        # Invented answers: one place fails, the others report one hour.
        if row["location_id"] % 2:
            return 500, None, "server error"
        start = params["start_date"]
        return 200, (
            '{"hourly": {"time": ["%sT00:00"], "temperature_2m": [1.5], "relative_humidity_2m": [50], '
            '"precipitation": [0], "wind_speed_10m": [3], "weathercode": [1]}}' % start
        ), None

    options = {"url": "https://weather.invalid/v1", "store_dir": str(tmp_path), "transport": transport, "pause_s": 0.0}
    planned = runs.backfill_requests(spark, small_root, dt.date(2031, 1, 1), dt.date(2031, 2, 10))
    first = runs.fetch_run(spark, small_root, requests=planned, **options).collect()
    assert len(first) == planned.count()
    assert {(r.reason, r.rows_parsed) for r in first} == {("http_error", 0), (None, 1)}
    assert all(r.audit_inserted + r.audit_refused == r.rows_parsed for r in first)
    again = runs.fetch_run(spark, small_root, requests=planned, **options).collect()
    assert sum(r.audit_inserted for r in again) == 0
