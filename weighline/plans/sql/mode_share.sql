-- Readings per scale and mode on the day before the history's clock, with the
-- share of the scale rounded half away from zero.
WITH d AS (SELECT CAST(max(created_at) AS DATE) - 1 AS day FROM weighings),
g AS (
  SELECT w.scale_id, w.mode, count(*) AS n FROM weighings w, d
  WHERE w.scale_id IN (22, 26, 27, 48, 49)
    AND w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
  GROUP BY w.scale_id, w.mode
),
s AS (SELECT *, sum(n) OVER (PARTITION BY scale_id) AS total FROM g)
SELECT d.day AS report_date, CAST(n AS BIGINT) AS reading_count,
       CAST(((2 * 10000 * CAST(n AS HUGEINT) + total) // (2 * total)) / 100 AS DECIMAL(10,2)) AS share_pct,
       mode, scale_id
FROM s, d
ORDER BY scale_id, mode NULLS FIRST
