-- The tare board's newest reading against the newest eligible tare reading
-- up to the history's clock.
WITH clock AS (SELECT max(created_at) AS as_of FROM weighings),
b AS (SELECT max(created_at) AS board_latest FROM tare_board),
e AS (
  SELECT w.created_at FROM weighings w, clock
  WHERE w.mode = 3 AND w.scale_id IN (22, 26, 27, 48, 49) AND w.created_at <= clock.as_of
)
SELECT clock.as_of AS run_at, b.board_latest,
       (SELECT max(created_at) FROM e) AS readings_latest,
       CAST(date_diff('microsecond', b.board_latest, (SELECT max(created_at) FROM e)) AS BIGINT) AS behind_us,
       CAST((SELECT count(*) FROM e WHERE b.board_latest IS NULL OR e.created_at > b.board_latest) AS BIGINT) AS newer_readings
FROM clock, b
