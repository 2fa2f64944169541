-- Distinct elements on the check scales per calendar date.
SELECT CAST(created_at AS DATE) AS report_date, CAST(count(DISTINCT element_id) AS BIGINT) AS element_count
FROM weighings
WHERE scale_id IN (48, 49) AND element_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
