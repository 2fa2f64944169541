-- The tare sample of a run at the end of every half hour that has tare readings.
WITH e AS (
  SELECT weighing_id, scale_id, tare, created_at FROM weighings
  WHERE mode = 3 AND scale_id IN (22, 26, 27, 48, 49) AND created_at IS NOT NULL
),
runs AS (
  SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, created_at, TIMESTAMP '2000-01-01 00:00:00') + INTERVAL 30 MINUTE AS run_at
  FROM e
),
j AS (
  SELECT runs.run_at, e.* FROM runs JOIN e
    ON e.created_at >= runs.run_at - INTERVAL 30 MINUTE AND e.created_at <= runs.run_at
),
r AS (SELECT *, row_number() OVER (PARTITION BY run_at, scale_id ORDER BY weighing_id) AS rn FROM j),
p AS (SELECT *, row_number() OVER (PARTITION BY run_at ORDER BY rn, scale_id) AS position FROM r)
SELECT run_at, CAST(position AS INTEGER) AS position, weighing_id, scale_id, tare, created_at
FROM p WHERE position <= 5
