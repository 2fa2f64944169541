-- Round-robin tare sample of every half-hour window of the history.
WITH e AS (
  SELECT weighing_id, scale_id, tare, created_at,
         time_bucket(INTERVAL 30 MINUTE, created_at, TIMESTAMP '2000-01-01 00:00:00') AS window_start
  FROM weighings
  WHERE mode = 3 AND scale_id IN (22, 26, 27, 48, 49) AND created_at IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, scale_id ORDER BY weighing_id) AS rn FROM e),
p AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY rn, scale_id) AS position FROM r)
SELECT window_start, CAST(position AS INTEGER) AS position, weighing_id, scale_id, tare, created_at
FROM p WHERE position <= 5
