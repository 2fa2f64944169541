-- Export records from the first to the last day of the export history.
WITH r AS (SELECT CAST(min(created_at) AS DATE) AS lo, CAST(max(created_at) AS DATE) AS hi FROM carcass_exports)
SELECT x.element_id, x.matrix_code, x.created_at, CAST(x.created_at AS DATE) AS created_date
FROM carcass_exports x, r
WHERE x.created_at >= CAST(r.lo AS TIMESTAMP) AND x.created_at < CAST(r.hi + 1 AS TIMESTAMP)
