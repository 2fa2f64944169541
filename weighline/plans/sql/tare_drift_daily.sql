-- Tare statistics of automatic-mode readings per date and reported scale.
WITH g AS (
  SELECT CAST(created_at AS DATE) AS report_date, scale_id, count(*) AS n,
         CAST(sum(tare) * 1000 AS HUGEINT) AS s, min(tare) AS lo, max(tare) AS hi
  FROM weighings
  WHERE mode = 3 AND scale_id IN (22, 26, 27, 48, 49) AND created_at IS NOT NULL AND tare IS NOT NULL
  GROUP BY 1, 2
)
SELECT report_date, scale_id, CAST(n AS BIGINT) AS readings,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 1000 AS DECIMAL(12,3)) AS mean_tare,
       lo AS min_tare, hi AS max_tare
FROM g
