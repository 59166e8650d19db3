-- First 20 (city, label) hourly counts, by city then count descending.
SELECT city, weather_description, CAST(count(*) AS BIGINT) AS n
FROM stg_weather
GROUP BY city, weather_description
ORDER BY city ASC, n DESC, weather_description ASC
LIMIT 20
