-- Five tare readings of the last 30 minutes before the history's clock,
-- dealt round-robin over the scales by ascending reading id.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
e AS (
  SELECT w.weighing_id, w.scale_id, w.tare, w.created_at,
         row_number() OVER (PARTITION BY w.scale_id ORDER BY w.weighing_id) AS rn
  FROM weighings w, clock
  WHERE w.mode = 3 AND w.scale_id IN (22, 26, 27, 48, 49)
    AND w.created_at >= clock.as_of - INTERVAL 30 MINUTE AND w.created_at <= clock.as_of
)
SELECT weighing_id, scale_id, tare, created_at FROM e ORDER BY rn, scale_id LIMIT 5
