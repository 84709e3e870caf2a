WITH d AS (SELECT sensor, ts, ethylene, r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11, r12, r13, r14, r15, r16, count(*) AS copies FROM sensor_history WHERE ts IS NOT NULL GROUP BY ALL)
SELECT sensor, min(ts) AS ts, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       min(ethylene) FILTER (WHERE NOT isnan(ethylene)) AS ethylene_min,
       max(ethylene) FILTER (WHERE NOT isnan(ethylene)) AS ethylene_max
FROM d GROUP BY sensor, CAST(round(ts * 1e6) AS BIGINT) HAVING count(*) >= 2
