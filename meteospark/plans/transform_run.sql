-- Rows per published model: staging as a view, the four marts as tables.
SELECT 'stg_weather' AS model, 'view' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM stg_weather
UNION ALL
SELECT 'mart_daily_weather_summary', 'table', CAST(count(*) AS BIGINT) FROM mart_daily_weather_summary
UNION ALL
SELECT 'mart_weekly_weather_trends', 'table', CAST(count(*) AS BIGINT) FROM weekly_trends
UNION ALL
SELECT 'mart_city_weather_profile', 'table', CAST(count(*) AS BIGINT) FROM city_profile
UNION ALL
SELECT 'mart_extreme_weather_events', 'table', CAST(count(*) AS BIGINT) FROM extreme_events
