-- Age of the newest ingest time at 2024-08-01 06:30:00, with pass/warn/error.
WITH newest AS (SELECT max(ingested_at) AS newest_ingested_at FROM observations),
aged AS (
    SELECT CAST(newest_ingested_at AS TIMESTAMP) AS newest_ingested_at,
        CAST(trunc((epoch_us(TIMESTAMP '2024-08-01 06:30:00') - epoch_us(newest_ingested_at)) / 1000000.0) AS BIGINT)
            AS age_seconds
    FROM newest
)
SELECT newest_ingested_at, age_seconds,
    CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 90000 THEN 'pass'
         WHEN age_seconds <= 176400 THEN 'warn' ELSE 'error' END AS status
FROM aged
