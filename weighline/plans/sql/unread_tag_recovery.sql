-- Untagged check-scale readings and the one carcass that fits each, where it fits no other.
WITH checked AS (SELECT * FROM weighings WHERE scale_id IN (48, 49)),
fits AS (
    SELECT DISTINCT u.weighing_id, u.scale_id, k.element_id
    FROM checked u JOIN checked k ON k.scale_id <> u.scale_id AND abs(k.net_weight - u.net_weight) <= 5
     AND CASE WHEN u.scale_id = 48 THEN k.created_at BETWEEN u.created_at AND u.created_at + INTERVAL 15 MINUTE
              ELSE k.created_at BETWEEN u.created_at - INTERVAL 15 MINUTE AND u.created_at END
    WHERE u.element_id = 0 AND k.element_id <> 0
      AND NOT EXISTS (SELECT 1 FROM checked o WHERE o.element_id = k.element_id AND o.scale_id = u.scale_id)
)
SELECT weighing_id, scale_id, element_id FROM fits
WHERE weighing_id IN (SELECT weighing_id FROM fits GROUP BY 1 HAVING count(*) = 1)
  AND element_id IN (SELECT element_id FROM fits GROUP BY 1 HAVING count(*) = 1)
