-- Per element on scale 48 that day: readings on each side, mode-3 maxima,
-- whether it qualifies and the pairs it adds.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
d AS (SELECT as_of, CAST(as_of AS DATE) - 1 AS day FROM clock),
a AS (
  SELECT w.element_id, count(*) AS n, max(CASE WHEN w.mode = 3 THEN w.net_weight END) AS m
  FROM weighings w, d
  WHERE w.scale_id = 48 AND w.element_id IS NOT NULL
    AND w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
  GROUP BY w.element_id
),
b AS (
  SELECT w.element_id, count(*) AS n, max(CASE WHEN w.mode = 3 THEN w.net_weight END) AS m
  FROM weighings w, d
  WHERE w.scale_id = 49 AND w.element_id IS NOT NULL AND w.created_at <= d.as_of
  GROUP BY w.element_id
)
SELECT d.day AS report_date, a.element_id, CAST(a.n AS BIGINT) AS a_readings,
       CAST(coalesce(b.n, 0) AS BIGINT) AS b_readings, a.m AS a_max, b.m AS b_max,
       coalesce(a.m - b.m BETWEEN -5 AND 5, false) AS qualifies,
       CAST(a.n * coalesce(b.n, 0) AS BIGINT) AS pair_count
FROM a LEFT JOIN b ON a.element_id = b.element_id, d
