-- Mode shares of every day of the history, first to last.
WITH g AS (
  SELECT CAST(w.created_at AS DATE) AS day, w.scale_id, w.mode, count(*) AS n FROM weighings w
  WHERE w.scale_id IN (22, 26, 27, 48, 49)
    AND w.created_at IS NOT NULL
  GROUP BY 1, 2, 3
),
s AS (SELECT *, sum(n) OVER (PARTITION BY day, scale_id) AS total FROM g)
SELECT day AS report_date, CAST(n AS BIGINT) AS reading_count,
       CAST(((2 * 10000 * CAST(n AS HUGEINT) + total) // (2 * total)) / 100 AS DECIMAL(10,2)) AS share_pct,
       mode, scale_id
FROM s
