-- Configured names with outer spaces, whether they can lose them, and the rows concerned.
WITH renames AS (
    SELECT DISTINCT city AS old_city, trim(city, ' ') AS new_city
    FROM locations
    WHERE city LIKE ' %' OR city LIKE '% '
),
judged AS (
    SELECT
        old_city,
        new_city,
        new_city <> ''
            AND new_city NOT IN (SELECT city FROM locations)
            AND count(*) OVER (PARTITION BY new_city) = 1 AS renamed
    FROM renames
),
analytic AS (SELECT city, count(*) AS n FROM observations GROUP BY city),
audit AS (SELECT city, count(*) AS n FROM audit_rows GROUP BY city),
merged AS (
    SELECT j.old_city, count(*) - count(DISTINCT a.recorded_at) AS n
    FROM judged j
    JOIN audit_rows a ON a.city = j.old_city OR a.city = j.new_city
    GROUP BY j.old_city
)
SELECT
    j.old_city,
    j.new_city,
    j.renamed,
    CASE WHEN j.renamed THEN coalesce(o.n, 0) ELSE 0 END AS analytic_rows,
    CASE WHEN j.renamed THEN coalesce(a.n, 0) ELSE 0 END AS audit_rows,
    CASE WHEN j.renamed THEN coalesce(m.n, 0) ELSE 0 END AS audit_dropped
FROM judged j
LEFT JOIN analytic o ON o.city = j.old_city
LEFT JOIN audit a ON a.city = j.old_city
LEFT JOIN merged m ON m.old_city = j.old_city
