-- Per scale and day: readings in and out of mode 3 and how often a reading
-- out of mode 3 followed one in it (time order, ties by id; no NULL modes).
WITH r AS (
  SELECT CAST(created_at AS DATE) AS report_date, scale_id, mode,
         lag(mode) OVER (PARTITION BY scale_id, CAST(created_at AS DATE) ORDER BY created_at, weighing_id) AS before
  FROM weighings
  WHERE created_at IS NOT NULL AND mode IS NOT NULL AND scale_id IS NOT NULL
)
SELECT report_date, scale_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE mode = 3) AS BIGINT) AS in_mode,
       CAST(count(*) FILTER (WHERE mode <> 3) AS BIGINT) AS out_of_mode,
       CAST(count(*) FILTER (WHERE before = 3 AND mode <> 3) AS BIGINT) AS exits
FROM r
GROUP BY 1, 2
