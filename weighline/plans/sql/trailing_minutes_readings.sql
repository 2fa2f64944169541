-- Every reading of the 30 minutes up to the clock, both bounds inclusive.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings)
SELECT w.weighing_id, w.element_id, w.scale_id, w.mode, w.net_weight, w.tare, w.created_at
FROM weighings w, clock
WHERE w.created_at >= clock.as_of - INTERVAL 30 MINUTE AND w.created_at <= clock.as_of
