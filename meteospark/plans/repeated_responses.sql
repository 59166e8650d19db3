-- Responses fetched more than once for one place and window with identical bodies.
SELECT location_id, start_date, end_date, CAST(count(*) AS BIGINT) AS copies,
    arg_min(payload_id, (fetched_at, payload_id)) AS first_payload_id,
    CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at,
    CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at
FROM api_payloads
WHERE body IS NOT NULL
GROUP BY location_id, start_date, end_date, body
HAVING count(*) > 1
