WITH h AS (SELECT *, CAST(floor(ts / 5) AS BIGINT) AS bucket FROM sensor_history WHERE ts IS NOT NULL),
b AS (
SELECT sensor, bucket,
       var_samp(r1) AS vr1,
       var_samp(r2) AS vr2,
       var_samp(r3) AS vr3,
       var_samp(r4) AS vr4,
       var_samp(r5) AS vr5,
       var_samp(r6) AS vr6,
       var_samp(r7) AS vr7,
       var_samp(r8) AS vr8,
       var_samp(r9) AS vr9,
       var_samp(r10) AS vr10,
       var_samp(r11) AS vr11,
       var_samp(r12) AS vr12,
       var_samp(r13) AS vr13,
       var_samp(r14) AS vr14,
       var_samp(r15) AS vr15,
       var_samp(r16) AS vr16,
       var_samp(ethylene) AS vethylene,
       avg(r1) AS ar1,
       avg(r2) AS ar2,
       avg(r3) AS ar3,
       avg(r4) AS ar4,
       avg(r5) AS ar5,
       avg(r6) AS ar6,
       avg(r7) AS ar7,
       avg(r8) AS ar8,
       avg(r9) AS ar9,
       avg(r10) AS ar10,
       avg(r11) AS ar11,
       avg(r12) AS ar12,
       avg(r13) AS ar13,
       avg(r14) AS ar14,
       avg(r15) AS ar15,
       avg(r16) AS ar16,
       avg(ethylene) AS aethylene
FROM h GROUP BY 1, 2),
tr AS (
SELECT h.sensor, y.ethylene AS label, CASE WHEN y.ethylene > 0.01 THEN 1 ELSE 0 END AS labelC,
       h.ts, h.ethylene, h.r1, h.r2, h.r3, h.r4, h.r5, h.r6, h.r7, h.r8, h.r9, h.r10, h.r11, h.r12, h.r13, h.r14, h.r15, h.r16, b.vr1, b.vr2, b.vr3, b.vr4, b.vr5, b.vr6, b.vr7, b.vr8, b.vr9, b.vr10, b.vr11, b.vr12, b.vr13, b.vr14, b.vr15, b.vr16, b.vethylene, b.ar1, b.ar2, b.ar3, b.ar4, b.ar5, b.ar6, b.ar7, b.ar8, b.ar9, b.ar10, b.ar11, b.ar12, b.ar13, b.ar14, b.ar15, b.ar16, b.aethylene
FROM h
JOIN b ON h.sensor = b.sensor AND h.bucket = b.bucket
JOIN sensor_history y
  ON h.sensor = y.sensor AND y.ts IS NOT NULL
 AND CAST(round(y.ts * 1e6) AS BIGINT) = CAST(round(h.ts * 1e6) AS BIGINT) + 5000000)
SELECT * FROM tr
