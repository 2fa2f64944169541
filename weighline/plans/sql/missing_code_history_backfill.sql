-- Missing-code figures of every day with export rows, first to last.
WITH t AS (
  SELECT CAST(x.created_at AS DATE) AS day, count(x.element_id) AS total,
         count(CASE WHEN x.matrix_code IS NULL THEN x.element_id END) AS missing
  FROM carcass_exports x
  WHERE x.created_at IS NOT NULL
  GROUP BY 1
)
SELECT day AS report_date, CAST(total AS BIGINT) AS hist_total, CAST(missing AS BIGINT) AS hist_missing,
       CASE WHEN total > 0 THEN CAST((missing * 100) // total AS INTEGER) END AS hist_missing_pct
FROM t
