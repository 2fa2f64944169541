-- One row per tagged carcass of either history.
WITH weighed AS (
    SELECT element_id, count(*) AS readings,
           max(net_weight) FILTER (scale_id = 48 AND mode = 3 AND net_weight BETWEEN 0 AND 1000) AS cbs1_weight,
           max(net_weight) FILTER (scale_id = 49 AND mode = 3 AND net_weight BETWEEN 0 AND 1000) AS cbs2_weight,
           max(created_at) AS last_reading_at
    FROM weighings WHERE element_id <> 0 GROUP BY element_id
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY element_id) AS exports,
           row_number() OVER (PARTITION BY element_id ORDER BY created_at DESC NULLS LAST, matrix_code DESC NULLS LAST) AS place
    FROM carcass_exports WHERE element_id <> 0
)
SELECT element_id, coalesce(readings, 0), cbs1_weight, cbs2_weight, last_reading_at,
       coalesce(exports, 0), created_at, matrix_code
FROM weighed FULL JOIN (SELECT * FROM ranked WHERE place = 1) USING (element_id)
