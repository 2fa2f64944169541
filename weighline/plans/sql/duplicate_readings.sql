-- Readings that repeat the previous reading of the same element, scale, mode
-- and weight with a higher id at most 2 seconds later.
WITH k AS (
  SELECT weighing_id, element_id, scale_id, mode, net_weight, created_at,
         lag(weighing_id) OVER w AS repeats_id, lag(created_at) OVER w AS before
  FROM weighings
  WHERE created_at IS NOT NULL AND element_id IS NOT NULL AND scale_id IS NOT NULL
  WINDOW w AS (PARTITION BY element_id, scale_id, mode, net_weight ORDER BY created_at, weighing_id)
)
SELECT weighing_id, repeats_id, element_id, scale_id, mode, net_weight, created_at,
       CAST(date_diff('microsecond', before, created_at) AS BIGINT) AS delay_us
FROM k
WHERE repeats_id < weighing_id AND date_diff('microsecond', before, created_at) <= 2000000
