-- Readings and missing fields per date and scale.
SELECT CAST(created_at AS DATE) AS report_date, scale_id,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE element_id IS NULL) AS BIGINT) AS null_element,
       CAST(count(*) FILTER (WHERE mode IS NULL) AS BIGINT) AS null_mode,
       CAST(count(*) FILTER (WHERE net_weight IS NULL) AS BIGINT) AS null_net_weight,
       CAST(count(*) FILTER (WHERE tare IS NULL) AS BIGINT) AS null_tare
FROM weighings
GROUP BY 1, 2
