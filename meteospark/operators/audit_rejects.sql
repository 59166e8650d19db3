-- Parsed rows the audit schema refuses, with the first reason and column.
SELECT payload_id, position, city, reason, "column"
FROM audit_checked
WHERE reason IS NOT NULL
