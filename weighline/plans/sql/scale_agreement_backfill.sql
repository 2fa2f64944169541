-- Agreement of every day of the history, first to last, side B every scale-49
-- reading with a time; pair join form.
WITH a AS (
  SELECT w.*, CAST(w.created_at AS DATE) AS day FROM weighings w
  WHERE w.scale_id = 48 AND w.element_id IS NOT NULL
    AND w.created_at IS NOT NULL
),
b AS (SELECT w.* FROM weighings w WHERE w.scale_id = 49 AND w.element_id IS NOT NULL AND w.created_at IS NOT NULL),
q AS (
  SELECT a.day, a.element_id FROM a JOIN b ON a.element_id = b.element_id
  WHERE a.mode = 3 AND b.mode = 3
  GROUP BY a.day, a.element_id
  HAVING max(a.net_weight) - max(b.net_weight) BETWEEN -5 AND 5
),
tot AS (
  SELECT a.day, count(*) AS p, count(a.net_weight - b.net_weight) AS c,
         CAST(sum(a.net_weight - b.net_weight) * 1000 AS HUGEINT) AS s
  FROM a JOIN b ON a.element_id = b.element_id
  JOIN q ON q.day = a.day AND q.element_id = a.element_id
  GROUP BY a.day
),
cnt AS (
  SELECT CAST(w.created_at AS DATE) AS day, count(DISTINCT w.element_id) AS e FROM weighings w
  WHERE w.scale_id IN (48, 49)
    AND w.created_at IS NOT NULL
  GROUP BY 1
)
SELECT tot.day AS report_date, CAST(tot.p AS BIGINT) AS pair_count, CAST(cnt.e AS BIGINT) AS element_count,
       CAST(((2 * 10000 * CAST(tot.p AS HUGEINT) + cnt.e) // (2 * cnt.e)) / 100 AS DECIMAL(10,2)) AS pair_pct,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + 10 * tot.c) // (20 * tot.c)) / 100 AS DECIMAL(10,2)) END AS avg_diff
FROM tot JOIN cnt ON tot.day = cnt.day
