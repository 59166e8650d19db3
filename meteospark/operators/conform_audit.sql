-- Parsed rows that fit the audit schema, converted to its types.
SELECT payload_id, position, city, country, lat_d AS latitude, lon_d AS longitude, recorded_at,
    temp_d AS temperature_c, hum_d AS humidity_pct, prec_d AS precipitation_mm, wind_d AS wind_speed_kmh,
    weather_code, ingested_at
FROM audit_checked
WHERE reason IS NULL
