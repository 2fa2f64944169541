-- Agreement of the day before the clock under bands of 1, 2, 5 and 10 kg; pair join form.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
d AS (SELECT as_of, CAST(as_of AS DATE) - 1 AS day FROM clock),
bands AS (SELECT * FROM (VALUES (1), (2), (5), (10)) t(t)),
a AS (
  SELECT w.* FROM weighings w, d
  WHERE w.scale_id = 48 AND w.element_id IS NOT NULL
    AND w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
),
b AS (SELECT w.* FROM weighings w, d WHERE w.scale_id = 49 AND w.element_id IS NOT NULL AND w.created_at <= d.as_of),
m AS (
  SELECT a.element_id, max(a.net_weight) - max(b.net_weight) AS diff FROM a JOIN b ON a.element_id = b.element_id
  WHERE a.mode = 3 AND b.mode = 3 GROUP BY a.element_id
),
q AS (SELECT bands.t, m.element_id FROM bands JOIN m ON m.diff BETWEEN -bands.t AND bands.t),
tot AS (
  SELECT q.t, count(*) AS p, count(a.net_weight - b.net_weight) AS c,
         CAST(sum(a.net_weight - b.net_weight) * 1000 AS HUGEINT) AS s
  FROM q JOIN a ON a.element_id = q.element_id JOIN b ON b.element_id = q.element_id
  GROUP BY q.t
),
cnt AS (
  SELECT count(DISTINCT w.element_id) AS e FROM weighings w, d
  WHERE w.scale_id IN (48, 49)
    AND w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
)
SELECT CAST(tot.t AS INTEGER) AS tolerance_kg, d.day AS report_date, CAST(tot.p AS BIGINT) AS pair_count,
       CAST(cnt.e AS BIGINT) AS element_count,
       CAST(((2 * 10000 * CAST(tot.p AS HUGEINT) + cnt.e) // (2 * cnt.e)) / 100 AS DECIMAL(10,2)) AS pair_pct,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + 10 * tot.c) // (20 * tot.c)) / 100 AS DECIMAL(10,2)) END AS avg_diff
FROM tot, cnt, d
