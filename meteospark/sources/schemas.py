"""Declared schemas of the stored tables and of the weather-service response.

Tables are always read with these schemas (never inferred), so a missing or
retyped column fails loudly instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

# The analytic store: one row per fetched hour per fetch, append-only.
OBSERVATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]
MEASURES = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]

# Fixed decimal types of the audit store: (precision, scale) per column.
AUDIT_DECIMALS = {
    "latitude": (9, 6),
    "longitude": (9, 6),
    "temperature_c": (5, 2),
    "humidity_pct": (5, 2),
    "precipitation_mm": (7, 3),
    "wind_speed_kmh": (7, 3),
}
NAME_MAX_CHARS = 100

# The audit store: first write wins, one row per (city, recorded_at).
AUDIT_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DecimalType(5, 2)),
        T.StructField("humidity_pct", T.DecimalType(5, 2)),
        T.StructField("precipitation_mm", T.DecimalType(7, 3)),
        T.StructField("wind_speed_kmh", T.DecimalType(7, 3)),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_ROWS.fields]

# Raw responses of one ingest run, one row per request.
API_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Names of the six parallel arrays under the response's ``hourly`` member, and the
# stored column each one becomes.
HOURLY_FIELDS = {
    "time": "recorded_at",
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "weathercode": "weather_code",
}

# The five hourly variables every request asks for, in request order.
REQUEST_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "weathercode",
]

HOURLY_ARRAYS = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
        T.StructField("weathercode", T.ArrayType(T.IntegerType())),
    ]
)

TABLES = {
    "locations": LOCATIONS,
    "observations": OBSERVATIONS,
    "audit_rows": AUDIT_ROWS,
    "api_payloads": API_PAYLOADS,
}
