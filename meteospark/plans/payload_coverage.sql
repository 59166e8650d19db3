-- Per response: hours that an audit insert would take, and how the others compare with the held rows.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, recorded_at ORDER BY ingested_at, payload_id, position) AS n
    FROM audit_checked WHERE reason IS NULL
),
stored AS (
    SELECT city, recorded_at, temperature_c AS t, humidity_pct AS h, precipitation_mm AS p, wind_speed_kmh AS w, weather_code AS c
    FROM audit_rows QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY id) = 1
),
held AS (
    SELECT *, FALSE AS fresh FROM stored
    UNION ALL
    SELECT city, recorded_at, temp_d, hum_d, prec_d, wind_d, weather_code, TRUE
    FROM ranked ANTI JOIN stored USING (city, recorded_at) WHERE n = 1
),
judged AS (
    SELECT r.payload_id, h.fresh AND r.n = 1 AS is_new,
        r.temp_d IS DISTINCT FROM h.t OR r.hum_d IS DISTINCT FROM h.h OR r.prec_d IS DISTINCT FROM h.p
            OR r.wind_d IS DISTINCT FROM h.w OR r.weather_code IS DISTINCT FROM h.c AS differs
    FROM ranked r JOIN held h ON r.city = h.city AND r.recorded_at = h.recorded_at
),
accepted AS (
    SELECT payload_id, count(*) FILTER (is_new) AS new_hours, count(*) FILTER (NOT is_new AND differs) AS revised_hours,
        count(*) FILTER (NOT is_new AND NOT differs) AS unchanged_hours
    FROM judged GROUP BY payload_id
),
parsed AS (SELECT payload_id, count(*) AS hours, count(reason) AS refused_hours FROM audit_checked GROUP BY payload_id)
SELECT a.payload_id, a.location_id, a.start_date, a.end_date, coalesce(hours, 0) AS hours, coalesce(refused_hours, 0) AS refused_hours,
    coalesce(new_hours, 0) AS new_hours, coalesce(revised_hours, 0) AS revised_hours, coalesce(unchanged_hours, 0) AS unchanged_hours
FROM api_payloads a LEFT JOIN parsed USING (payload_id) LEFT JOIN accepted USING (payload_id)
