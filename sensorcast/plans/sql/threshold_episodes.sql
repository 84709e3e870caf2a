WITH v AS (SELECT * FROM sensor_history WHERE ts IS NOT NULL AND ethylene IS NOT NULL AND NOT isnan(ethylene)),
t AS (SELECT sensor, ts, bool_or(ethylene > 0.01) AS above, max(ethylene) AS peak FROM v GROUP BY 1, 2),
g AS (SELECT *, sum(CASE WHEN above THEN 0 ELSE 1 END) OVER (PARTITION BY sensor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp FROM t)
SELECT sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ts, max(peak) AS peak
FROM g WHERE above GROUP BY sensor, grp
