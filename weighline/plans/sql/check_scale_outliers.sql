-- Elements whose mode-3 maxima on scale 48 (that day) and 49 (up to the clock)
-- are both set and differ by more than 5.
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
SELECT d.day AS report_date, a.element_id, a.m AS a_max, b.m AS b_max,
       CAST(a.m - b.m AS DECIMAL(13,3)) AS max_diff, CAST(a.n AS BIGINT) AS a_readings, CAST(b.n AS BIGINT) AS b_readings
FROM a JOIN b ON a.element_id = b.element_id, d
WHERE a.m IS NOT NULL AND b.m IS NOT NULL AND NOT (a.m - b.m BETWEEN -5 AND 5)
