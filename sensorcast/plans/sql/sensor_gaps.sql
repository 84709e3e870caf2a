WITH t AS (SELECT DISTINCT sensor, ts FROM sensor_history WHERE ts IS NOT NULL),
l AS (SELECT sensor, lag(ts) OVER (PARTITION BY sensor ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT sensor, gap_start, gap_end, gap_end - gap_start AS gap_s FROM l
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 1.0
