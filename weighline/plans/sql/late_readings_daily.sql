-- Per date: readings, readings stamped earlier than some reading with a lower
-- id, and the largest such lateness in microseconds.
WITH r AS (
  SELECT weighing_id, created_at,
         max(created_at) OVER (ORDER BY weighing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM weighings
  WHERE created_at IS NOT NULL
)
SELECT CAST(created_at AS DATE) AS report_date,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE created_at < latest_before) AS BIGINT) AS late_readings,
       CAST(max(CASE WHEN created_at < latest_before THEN date_diff('microsecond', created_at, latest_before) END) AS BIGINT) AS max_lateness_us
FROM r
GROUP BY 1
