-- Least squares of the second check scale's weight on the first one's, per day.
WITH a AS (
    SELECT created_at::DATE AS report_date, element_id, max(net_weight) AS a
    FROM weighings WHERE scale_id = 48 AND mode = 3 AND element_id <> 0 GROUP BY ALL
), b AS (
    SELECT element_id, max(net_weight) AS b
    FROM weighings WHERE scale_id = 49 AND mode = 3 AND created_at IS NOT NULL GROUP BY ALL
)
SELECT report_date, count(*) AS carcasses, round(regr_slope(b::DOUBLE, a::DOUBLE), 6), round(regr_intercept(b::DOUBLE, a::DOUBLE), 3)
FROM a JOIN b USING (element_id)
WHERE report_date IS NOT NULL AND abs(a - b) <= 5
GROUP BY report_date HAVING min(a) < max(a)
