-- One request per active place for 2024-07-02 .. 2024-08-01 (30 days back, inclusive).
SELECT location_id, latitude, longitude,
    CAST(DATE '2024-08-01' - INTERVAL 30 DAY AS DATE) AS start_date,
    DATE '2024-08-01' AS end_date,
    'Africa/Nairobi' AS timezone,
    ['temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m', 'weathercode'] AS variables
FROM locations WHERE active
