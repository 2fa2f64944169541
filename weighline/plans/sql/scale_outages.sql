-- Successive readings of a scale on one date that lie more than 30 minutes apart.
WITH listed AS (
    SELECT scale_id, created_at FROM weighings WHERE scale_id IN (22, 26, 27, 48, 49) AND created_at IS NOT NULL
), gaps AS (
    SELECT scale_id, created_at AS outage_start,
           lead(created_at) OVER (PARTITION BY scale_id, created_at::DATE ORDER BY created_at) AS outage_end
    FROM listed QUALIFY outage_end - outage_start > INTERVAL 30 MINUTE
)
SELECT g.scale_id, outage_start, outage_end, count(o.scale_id) AS other_readings
FROM gaps g LEFT JOIN listed o ON o.scale_id <> g.scale_id AND o.created_at > outage_start AND o.created_at < outage_end
GROUP BY ALL
