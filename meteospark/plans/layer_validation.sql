-- Rows and first/last dates per city in the audit store, raw store and daily mart.
SELECT 'audit' AS layer, city, CAST(count(*) AS BIGINT) AS row_count,
    min(CAST(recorded_at AS DATE)) AS first_date, max(CAST(recorded_at AS DATE)) AS last_date
FROM audit_rows GROUP BY city
UNION ALL
SELECT 'analytic', city, CAST(count(*) AS BIGINT),
    min(CAST(recorded_at AS DATE)), max(CAST(recorded_at AS DATE))
FROM observations GROUP BY city
UNION ALL
SELECT 'daily', city, CAST(count(*) AS BIGINT), min(record_date), max(record_date)
FROM mart_daily_weather_summary GROUP BY city
