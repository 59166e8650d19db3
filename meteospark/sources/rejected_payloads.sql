-- Refused payloads with their first reason.
SELECT payload_id, location_id, reason, http_status, error
FROM classified_payloads
WHERE reason IS NOT NULL
