-- Per non-NULL city: newest ingest time, newest hour and all stored rows.
SELECT city, CAST(max(ingested_at) AS TIMESTAMP) AS newest_ingested_at,
    CAST(max(recorded_at) AS TIMESTAMP) AS newest_recorded_at, CAST(count(*) AS BIGINT) AS raw_rows
FROM observations
WHERE city IS NOT NULL
GROUP BY city
