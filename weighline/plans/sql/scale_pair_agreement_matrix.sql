-- Agreement of every ordered pair of different reported scales on the day
-- before the clock; pair join form.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
d AS (SELECT as_of, CAST(as_of AS DATE) - 1 AS day FROM clock),
sc AS (SELECT * FROM (VALUES (22), (26), (27), (48), (49)) t(s)),
pr AS (SELECT x.s AS sa, y.s AS sb FROM sc x, sc y WHERE x.s <> y.s),
a AS (
  SELECT w.* FROM weighings w, d
  WHERE w.scale_id IN (22, 26, 27, 48, 49) AND w.element_id IS NOT NULL
    AND w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
),
b AS (
  SELECT w.* FROM weighings w, d
  WHERE w.scale_id IN (22, 26, 27, 48, 49) AND w.element_id IS NOT NULL AND w.created_at <= d.as_of
),
q AS (
  SELECT a.scale_id AS sa, b.scale_id AS sb, a.element_id
  FROM a JOIN b ON a.element_id = b.element_id AND a.scale_id <> b.scale_id
  WHERE a.mode = 3 AND b.mode = 3
  GROUP BY 1, 2, 3
  HAVING max(a.net_weight) - max(b.net_weight) BETWEEN -5 AND 5
),
tot AS (
  SELECT q.sa, q.sb, count(*) AS p, count(a.net_weight - b.net_weight) AS c,
         CAST(sum(a.net_weight - b.net_weight) * 1000 AS HUGEINT) AS s
  FROM q JOIN a ON a.element_id = q.element_id AND a.scale_id = q.sa
         JOIN b ON b.element_id = q.element_id AND b.scale_id = q.sb
  GROUP BY 1, 2
),
cnt AS (
  SELECT pr.sa, pr.sb, count(DISTINCT a.element_id) AS e
  FROM pr JOIN a ON a.scale_id = pr.sa OR a.scale_id = pr.sb
  GROUP BY 1, 2
)
SELECT tot.sa AS scale_a, tot.sb AS scale_b, d.day AS report_date, CAST(tot.p AS BIGINT) AS pair_count,
       CAST(cnt.e AS BIGINT) AS element_count,
       CAST(((2 * 10000 * CAST(tot.p AS HUGEINT) + cnt.e) // (2 * cnt.e)) / 100 AS DECIMAL(10,2)) AS pair_pct,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + 10 * tot.c) // (20 * tot.c)) / 100 AS DECIMAL(10,2)) END AS avg_diff
FROM tot JOIN cnt ON tot.sa = cnt.sa AND tot.sb = cnt.sb, d
