SELECT x.sensor, x.ts, x.ethylene, y.ethylene AS label,
       CASE WHEN y.ethylene > 0.01 THEN 1 ELSE 0 END AS labelC
FROM sensor_history x
JOIN sensor_history y
  ON x.sensor = y.sensor
 AND CAST(round(y.ts * 1e6) AS BIGINT) = CAST(round(x.ts * 1e6) AS BIGINT) + 5000000
WHERE x.ts IS NOT NULL AND y.ts IS NOT NULL
