-- Export records with an element id per matrix code on the day before the clock.
WITH d AS (SELECT CAST(max(created_at) AS DATE) - 1 AS day FROM carcass_exports)
SELECT d.day AS report_date, x.matrix_code, CAST(count(*) AS BIGINT) AS carcass_count
FROM carcass_exports x, d
WHERE x.element_id IS NOT NULL
  AND x.created_at >= CAST(d.day AS TIMESTAMP) AND x.created_at < CAST(d.day + 1 AS TIMESTAMP)
GROUP BY d.day, x.matrix_code
