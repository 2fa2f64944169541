-- Agreement as runs at 06:00 and 18:00 after every day with scale-48 readings
-- saw the history: side A that day, side B scale-49 readings up to the run.
WITH runs AS (
  SELECT DISTINCT CAST(CAST(created_at AS DATE) + 1 AS TIMESTAMP) + h.h AS run_at
  FROM weighings, (VALUES (INTERVAL 6 HOUR), (INTERVAL 18 HOUR)) h(h)
  WHERE scale_id = 48 AND created_at IS NOT NULL
),
rd AS (SELECT run_at, CAST(run_at AS DATE) - 1 AS day FROM runs),
a AS (
  SELECT rd.run_at, rd.day, w.* FROM rd JOIN weighings w
    ON w.created_at >= CAST(rd.day AS TIMESTAMP) AND w.created_at < CAST(rd.day + 1 AS TIMESTAMP)
  WHERE w.scale_id = 48 AND w.element_id IS NOT NULL
),
b AS (SELECT * FROM weighings WHERE scale_id = 49 AND element_id IS NOT NULL),
q AS (
  SELECT a.run_at, a.element_id FROM a JOIN b ON a.element_id = b.element_id AND b.created_at <= a.run_at
  WHERE a.mode = 3 AND b.mode = 3
  GROUP BY a.run_at, a.element_id
  HAVING max(a.net_weight) - max(b.net_weight) BETWEEN -5 AND 5
),
tot AS (
  SELECT a.run_at, a.day, count(*) AS p, count(a.net_weight - b.net_weight) AS c,
         CAST(sum(a.net_weight - b.net_weight) * 1000 AS HUGEINT) AS s
  FROM a JOIN b ON a.element_id = b.element_id AND b.created_at <= a.run_at
  JOIN q ON q.run_at = a.run_at AND q.element_id = a.element_id
  GROUP BY a.run_at, a.day
),
cnt AS (
  SELECT CAST(created_at AS DATE) AS day, count(DISTINCT element_id) AS e FROM weighings
  WHERE scale_id IN (48, 49) AND created_at IS NOT NULL
  GROUP BY 1
)
SELECT tot.run_at, tot.day AS report_date, CAST(tot.p AS BIGINT) AS pair_count, CAST(cnt.e AS BIGINT) AS element_count,
       CAST(((2 * 10000 * CAST(tot.p AS HUGEINT) + cnt.e) // (2 * cnt.e)) / 100 AS DECIMAL(10,2)) AS pair_pct,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + 10 * tot.c) // (20 * tot.c)) / 100 AS DECIMAL(10,2)) END AS avg_diff
FROM tot JOIN cnt ON tot.day = cnt.day
