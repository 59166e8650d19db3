-- Staged rows and distinct cities per weather code.
SELECT weather_code, weather_description, CAST(count(*) AS BIGINT) AS hourly_rows,
    CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM stg_weather
GROUP BY weather_code, weather_description
