-- Export records per hour of the day before the export history's clock.
WITH d AS (SELECT CAST(max(created_at) AS DATE) - 1 AS day FROM carcass_exports),
t AS (
  SELECT CAST(hour(x.created_at) AS INTEGER) AS h, count(x.element_id) AS total,
         count(CASE WHEN x.matrix_code IS NULL THEN x.element_id END) AS missing
  FROM carcass_exports x, d
  WHERE x.created_at >= CAST(d.day AS TIMESTAMP) AND x.created_at < CAST(d.day + 1 AS TIMESTAMP)
  GROUP BY 1
)
SELECT d.day AS report_date, h AS hour, CAST(total AS BIGINT) AS hist_total, CAST(missing AS BIGINT) AS hist_missing,
       CASE WHEN total > 0 THEN CAST((missing * 100) // total AS INTEGER) END AS hist_missing_pct
FROM t, d
