-- Each tagged carcass's last check-scale reading, for carcasses without an export record.
SELECT element_id, weighing_id, scale_id, net_weight, created_at
FROM weighings w
WHERE scale_id IN (48, 49)
  AND element_id <> 0
  AND NOT EXISTS (SELECT 1 FROM carcass_exports e WHERE e.element_id = w.element_id)
QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY weighing_id DESC) = 1
