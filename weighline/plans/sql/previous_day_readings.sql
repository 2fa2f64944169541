-- Every reading of the calendar day before the clock.
WITH d AS (SELECT CAST(max(created_at) AS DATE) - 1 AS day FROM weighings)
SELECT w.weighing_id, w.element_id, w.scale_id, w.mode, w.net_weight, w.tare, w.created_at
FROM weighings w, d
WHERE w.created_at >= CAST(d.day AS TIMESTAMP) AND w.created_at < CAST(d.day + 1 AS TIMESTAMP)
