"""Weather-service responses: validation, quarantine reasons and hourly rows.

A response body is a JSON object whose ``hourly`` member holds six parallel arrays.
Each payload is judged on its own; the first reason that applies wins:

    unknown_location  location_id is not configured
    transport_error   no HTTP status (the request never got a response)
    http_error        status other than 200
    invalid_json      body missing, not JSON, not a JSON object, or with an element in a
                      numeric array that is neither a finite number, null nor the token NaN;
                      weather codes must be whole and fit 32 bits
    missing_hourly    no ``hourly`` object, or one of the six arrays is absent
    unequal_lengths   the six arrays differ in length
    bad_time          a time element is not a valid 'YYYY-MM-DDTHH:MM'

Accepted payloads become one row per array position.  Names and positions come from
the configured place, never from the body; the fetch time becomes ``ingested_at``.

Cost: a valid body is parsed once, with the typed schema.  Only a payload whose typed
parse fails is parsed again (as raw members) to find the reason, inside a ``CASE``
branch that Spark evaluates lazily per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.sources.schemas import HOURLY_FIELDS

ARRAYS = list(HOURLY_FIELDS)  # time, temperature_2m, ..., weathercode
NUMERIC_ARRAYS = ARRAYS[1:]
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
CORRUPT = "_corrupt_record"

REASONS = [
    "unknown_location",
    "transport_error",
    "http_error",
    "invalid_json",
    "missing_hourly",
    "unequal_lengths",
    "bad_time",
]

# Typed read of the body.  Numbers are read as doubles, the weather code too, so a NaN
# token anywhere is a value rather than a parse failure.
_TYPED = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(a, T.ArrayType(T.DoubleType())) for a in NUMERIC_ARRAYS]
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
# Structural read: any value of ``hourly`` kept as its raw JSON text.
_OUTER = T.StructType([T.StructField("hourly", T.StringType()), T.StructField(CORRUPT, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _is_object_text(c: Column) -> Column:
    """Whether the text is one object, with nothing but white space around it.

    A parser stops after the first value, so the values are counted, as those of an array.
    Tokens that stand for no finite number are no JSON to that count and are replaced.
    """
    trimmed = F.trim(c, F.lit(" \t\r\n"))
    numbers = F.replace(F.replace(F.replace(trimmed, F.lit("NaN"), F.lit("0")), F.lit("Infinity"), F.lit("0")), F.lit("INF"), F.lit("0"))
    values = F.json_array_length(F.concat(F.lit("["), numbers, F.lit("]")))
    return trimmed.startswith("{") & trimmed.endswith("}") & F.coalesce(values == 1, F.lit(False))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _json_reason(body: Column) -> Column:
    """Reason for a body whose typed parse failed: invalid_json or missing_hourly."""
    outer = F.from_json(body, _OUTER, _JSON_OPTIONS)
    hourly_text = outer["hourly"]
    members = F.from_json(hourly_text, T.MapType(T.StringType(), T.StringType()), _JSON_OPTIONS)
    arrays_present = _all([F.coalesce(F.ltrim(members[a]).startswith("["), F.lit(False)) for a in ARRAYS])
    return (
        F.when(body.isNull() | ~_is_object_text(body), F.lit("invalid_json"))
        .when(outer.isNull() | outer[CORRUPT].isNotNull(), F.lit("invalid_json"))
        .when(hourly_text.isNull() | ~F.ltrim(hourly_text).startswith("{"), F.lit("missing_hourly"))
        .when(~arrays_present, F.lit("missing_hourly"))
        # Valid JSON with the six arrays, but an element of the wrong kind.
        .otherwise(F.lit("invalid_json"))
    )


def _unusable_number(body: Column, hourly: Column) -> Column:
    """Whether a numeric array holds what a lenient parser takes for a number.

    That is an infinite value, a broken weather code, or NaN in quotes; only bodies with such
    a string are parsed again to see where it stands.
    """
    infinite = _any([F.exists(hourly[a], lambda x: F.abs(x) == float("inf")) for a in NUMERIC_ARRAYS])
    broken_code = F.exists(hourly["weathercode"], lambda x: ~F.isnan(x) & ((x != F.rint(x)) | (F.abs(x) > 2**31 - 1)))
    members = F.from_json(F.from_json(body, _OUTER, _JSON_OPTIONS)["hourly"], T.MapType(T.StringType(), T.StringType()), _JSON_OPTIONS)
    quoted = F.when(body.contains('"NaN"'), _any([members[a].contains('"') for a in NUMERIC_ARRAYS]))
    return F.coalesce(infinite, F.lit(False)) | F.coalesce(broken_code, F.lit(False)) | F.coalesce(quoted, F.lit(False))


def classify(payloads: DataFrame, locations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Payloads with the configured place, the typed ``hourly`` arrays and ``reason``.

    ``reason`` is NULL for an accepted payload.  Locations are joined on location_id
    (unique there); adaptive execution broadcasts them when their measured size is
    below the broadcast threshold and shuffle-joins otherwise.

    ``partitions`` spreads the payloads over that many tasks (hashing payload_id)
    before parsing, for tables stored in few large files: parsing costs far more CPU
    than moving the bodies.  The typed parse is its own column, referenced by every
    later expression, so each body is parsed once.
    """
    if partitions:
        payloads = payloads.repartition(partitions, "payload_id")
    places = locations.select(
        "location_id", "city", "country", "latitude", "longitude", F.lit(True).alias("_known")
    )
    p = payloads.join(places, "location_id", "left").withColumn(
        "_typed", F.from_json(F.col("body"), _TYPED, _JSON_OPTIONS)
    )
    typed = F.col("_typed")
    hourly = typed["hourly"]
    typed_ok = _all(
        [
            F.col("body").isNotNull(),
            _is_object_text(F.col("body")),
            typed.isNotNull(),
            typed[CORRUPT].isNull(),
            hourly.isNotNull(),
            *[hourly[a].isNotNull() for a in ARRAYS],
            ~_unusable_number(F.col("body"), hourly),
        ]
    )
    n = F.size(hourly["time"])
    unequal = _any([F.size(hourly[a]) != n for a in NUMERIC_ARRAYS])
    bad_time = F.exists(
        hourly["time"],
        lambda t: t.isNull() | ~t.rlike(TIME_PATTERN) | t.try_cast("timestamp_ntz").isNull(),
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_location"))
        .when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~typed_ok, _json_reason(F.col("body")))
        .when(unequal, F.lit("unequal_lengths"))
        .when(bad_time, F.lit("bad_time"))
    )
    return p.select(
        *[c for c in p.columns if c not in ("_typed", "_known")],
        F.when(typed_ok, hourly).alias("hourly"),
        reason.alias("reason"),
    )


def rejected_payloads(classified: DataFrame) -> DataFrame:
    """One row per refused payload with its reason; the body is left out."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "location_id", "reason", "http_status", "error"
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Refused payloads with reason and body, as written to the quarantine folder."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "location_id", "start_date", "end_date", "timezone", "fetched_at",
        "http_status", "error", "reason", "body",
    )


def _number(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def parse_payloads(classified: DataFrame) -> DataFrame:
    """One typed row per position of every accepted payload's hourly arrays."""
    # A refused payload explodes a NULL array into no rows.  Exploding instead of
    # filtering on ``reason`` keeps the parse from being copied into a pushed-down filter.
    zipped = F.when(
        F.col("reason").isNull(), F.arrays_zip(*[F.col("hourly")[a].alias(a) for a in ARRAYS])
    )
    rows = classified.select(
        "payload_id", "location_id", "city", "country", "latitude", "longitude", "fetched_at",
        F.posexplode(zipped).alias("position", "h"),
    )
    return rows.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        "location_id",
        "city",
        "country",
        "latitude",
        "longitude",
        F.col("h.time").try_cast("timestamp_ntz").alias("recorded_at"),
        _number(F.col("h.temperature_2m")).alias("temperature_c"),
        _number(F.col("h.relative_humidity_2m")).alias("humidity_pct"),
        _number(F.col("h.precipitation")).alias("precipitation_mm"),
        _number(F.col("h.wind_speed_10m")).alias("wind_speed_kmh"),
        _number(F.col("h.weathercode")).try_cast("int").alias("weather_code"),
        F.col("fetched_at").alias("ingested_at"),
    )
