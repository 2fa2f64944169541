-- Smallest live code-0 count next to the history figures of the same day.
WITH d AS (SELECT CAST(max(created_at) AS DATE) - 1 AS day FROM carcass_exports),
live AS (SELECT min(carcass_count) AS live_missing, count(*) AS n FROM live_matrix_counts WHERE matrix_code = 0),
t AS (
  SELECT count(x.element_id) AS total,
         count(CASE WHEN x.matrix_code IS NULL THEN x.element_id END) AS missing
  FROM carcass_exports x, d
  WHERE x.created_at >= CAST(d.day AS TIMESTAMP) AND x.created_at < CAST(d.day + 1 AS TIMESTAMP)
)
SELECT live.live_missing, CAST(total AS BIGINT) AS hist_total, CAST(missing AS BIGINT) AS hist_missing,
       CASE WHEN total > 0 THEN CAST((missing * 100) // total AS INTEGER) END AS hist_missing_pct,
       d.day AS report_date
FROM live, t, d
WHERE live.n > 0
