-- Agreement per hour of the day before the clock: side A the hour's scale-48
-- readings, side B scale-49 readings up to the clock; pair join form.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
d AS (SELECT as_of, CAST(as_of AS DATE) - 1 AS day FROM clock),
dayrows AS (
  SELECT w.*, CAST(hour(w.created_at) AS INTEGER) AS h FROM weighings w, d
  WHERE w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
),
a AS (SELECT * FROM dayrows WHERE scale_id = 48 AND element_id IS NOT NULL),
b AS (SELECT w.* FROM weighings w, d WHERE w.scale_id = 49 AND w.element_id IS NOT NULL AND w.created_at <= d.as_of),
q AS (
  SELECT a.h, a.element_id FROM a JOIN b ON a.element_id = b.element_id
  WHERE a.mode = 3 AND b.mode = 3
  GROUP BY a.h, a.element_id
  HAVING max(a.net_weight) - max(b.net_weight) BETWEEN -5 AND 5
),
tot AS (
  SELECT a.h, count(*) AS p, count(a.net_weight - b.net_weight) AS c,
         CAST(sum(a.net_weight - b.net_weight) * 1000 AS HUGEINT) AS s
  FROM a JOIN b ON a.element_id = b.element_id JOIN q ON q.h = a.h AND q.element_id = a.element_id
  GROUP BY a.h
),
cnt AS (SELECT h, count(DISTINCT element_id) AS e FROM dayrows WHERE scale_id IN (48, 49) GROUP BY h)
SELECT d.day AS report_date, tot.h AS hour, CAST(tot.p AS BIGINT) AS pair_count, CAST(cnt.e AS BIGINT) AS element_count,
       CAST(((2 * 10000 * CAST(tot.p AS HUGEINT) + cnt.e) // (2 * cnt.e)) / 100 AS DECIMAL(10,2)) AS pair_pct,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + 10 * tot.c) // (20 * tot.c)) / 100 AS DECIMAL(10,2)) END AS avg_diff
FROM tot JOIN cnt ON tot.h = cnt.h, d
