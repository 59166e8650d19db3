-- Every payload with its configured place, its hourly member and the first refusal reason.
WITH joined AS (
    SELECT p.payload_id, p.location_id, p.fetched_at, p.http_status, p.error, p.body,
        l.city, l.country, l.latitude, l.longitude, l.location_id IS NOT NULL AS known,
        CASE WHEN p.body IS NOT NULL AND json_valid(p.body) AND json_type(p.body) = 'OBJECT' THEN p.body END AS obj
    FROM api_payloads p LEFT JOIN locations l ON p.location_id = l.location_id
),
members AS (
    SELECT *, CASE WHEN json_type(obj, '$.hourly') = 'OBJECT' THEN json_extract(obj, '$.hourly') END AS hourly
    FROM joined
),
arrays AS (
    SELECT *,
        coalesce(json_type(hourly, '$.time') = 'ARRAY' AND json_type(hourly, '$.temperature_2m') = 'ARRAY'
            AND json_type(hourly, '$.relative_humidity_2m') = 'ARRAY' AND json_type(hourly, '$.precipitation') = 'ARRAY'
            AND json_type(hourly, '$.wind_speed_10m') = 'ARRAY' AND json_type(hourly, '$.weathercode') = 'ARRAY', false)
            AS has_arrays
    FROM members
)
SELECT *,
    CASE
        WHEN NOT known THEN 'unknown_location'
        WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN obj IS NULL THEN 'invalid_json'
        WHEN hourly IS NULL OR NOT has_arrays THEN 'missing_hourly'
        WHEN json_array_length(hourly, '$.temperature_2m') <> json_array_length(hourly, '$.time')
            OR json_array_length(hourly, '$.relative_humidity_2m') <> json_array_length(hourly, '$.time')
            OR json_array_length(hourly, '$.precipitation') <> json_array_length(hourly, '$.time')
            OR json_array_length(hourly, '$.wind_speed_10m') <> json_array_length(hourly, '$.time')
            OR json_array_length(hourly, '$.weathercode') <> json_array_length(hourly, '$.time') THEN 'unequal_lengths'
        WHEN coalesce(list_bool_or(list_transform(json_extract_string(hourly, '$.time[*]'),
            lambda t: t IS NULL OR NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)), false) THEN 'bad_time'
    END AS reason
FROM arrays
