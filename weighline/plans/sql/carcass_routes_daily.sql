-- Passages of carcasses between scales and export, per day of their first stop and route.
WITH stops AS (
    SELECT element_id, created_at, scale_id AS place, scale_id::VARCHAR AS stop FROM weighings WHERE element_id <> 0 AND scale_id IS NOT NULL
    UNION ALL
    SELECT element_id, created_at, 9999999999, 'export' FROM carcass_exports WHERE element_id <> 0
), marked AS (
    SELECT *, lag(stop) OVER w AS previous,
           coalesce(created_at > lag(created_at) OVER w + INTERVAL 12 HOUR, true) AS starts
    FROM stops WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY element_id ORDER BY created_at, place)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY element_id ORDER BY created_at, place ROWS UNBOUNDED PRECEDING) AS passage FROM marked
), passages AS (
    SELECT min(created_at)::DATE AS report_date, date_diff('microsecond', min(created_at), max(created_at)) AS micros,
           string_agg(stop, '>' ORDER BY created_at, place) FILTER (starts OR stop <> previous) AS route
    FROM numbered GROUP BY element_id, passage
)
SELECT report_date, route, count(*), sum(micros)::DOUBLE / (count(*) * 60000000) FROM passages GROUP BY ALL
