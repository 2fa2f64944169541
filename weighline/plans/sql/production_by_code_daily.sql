-- Each exported carcass on the date and under the code of its last export.
WITH weights AS (
    SELECT element_id,
           coalesce(max(net_weight) FILTER (scale_id = 48), max(net_weight) FILTER (scale_id = 49)) AS weight
    FROM weighings WHERE mode = 3 AND net_weight BETWEEN 0 AND 1000 GROUP BY element_id
), last AS (
    SELECT * FROM carcass_exports WHERE element_id <> 0
    QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY created_at DESC NULLS LAST, matrix_code DESC NULLS LAST) = 1
)
SELECT created_at::DATE AS report_date, matrix_code, count(*) AS carcasses, count(weight) AS weighed_carcasses, sum(weight) AS total_weight
FROM last LEFT JOIN weights USING (element_id)
GROUP BY ALL
