-- One typed row per array position of every accepted payload; NaN and null become NULL.
WITH lists AS (
    SELECT payload_id, location_id, city, country, latitude, longitude, fetched_at,
        json_extract_string(hourly, '$.time[*]') AS t,
        json_extract_string(hourly, '$.temperature_2m[*]') AS temp,
        json_extract_string(hourly, '$.relative_humidity_2m[*]') AS hum,
        json_extract_string(hourly, '$.precipitation[*]') AS prec,
        json_extract_string(hourly, '$.wind_speed_10m[*]') AS wind,
        json_extract_string(hourly, '$.weathercode[*]') AS code
    FROM classified_payloads
    WHERE reason IS NULL
),
exploded AS (
    SELECT payload_id, location_id, city, country, latitude, longitude, fetched_at,
        unnest(generate_series(0, len(t) - 1)) AS position,
        unnest(t) AS t, unnest(temp) AS temp, unnest(hum) AS hum, unnest(prec) AS prec,
        unnest(wind) AS wind, unnest(code) AS code
    FROM lists
),
typed AS (
    SELECT *, CAST(temp AS DOUBLE) AS temp_d, CAST(hum AS DOUBLE) AS hum_d, CAST(prec AS DOUBLE) AS prec_d,
        CAST(wind AS DOUBLE) AS wind_d, CAST(code AS DOUBLE) AS code_d
    FROM exploded
)
SELECT payload_id, CAST(position AS INTEGER) AS position, location_id, city, country, latitude, longitude,
    CAST(strptime(t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS recorded_at,
    CASE WHEN isnan(temp_d) THEN NULL ELSE temp_d END AS temperature_c,
    CASE WHEN isnan(hum_d) THEN NULL ELSE hum_d END AS humidity_pct,
    CASE WHEN isnan(prec_d) THEN NULL ELSE prec_d END AS precipitation_mm,
    CASE WHEN isnan(wind_d) THEN NULL ELSE wind_d END AS wind_speed_kmh,
    CASE WHEN isnan(code_d) THEN NULL ELSE CAST(trunc(code_d) AS INTEGER) END AS weather_code,
    CAST(fetched_at AS TIMESTAMP) AS ingested_at
FROM typed
