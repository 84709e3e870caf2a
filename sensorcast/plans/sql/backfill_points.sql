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
rows AS (SELECT h.sensor, h.ts, h.ethylene, h.r1, h.r2, h.r3, h.r4, h.r5, h.r6, h.r7, h.r8, h.r9, h.r10, h.r11, h.r12, h.r13, h.r14, h.r15, h.r16, b.vr1, b.vr2, b.vr3, b.vr4, b.vr5, b.vr6, b.vr7, b.vr8, b.vr9, b.vr10, b.vr11, b.vr12, b.vr13, b.vr14, b.vr15, b.vr16, b.vethylene, b.ar1, b.ar2, b.ar3, b.ar4, b.ar5, b.ar6, b.ar7, b.ar8, b.ar9, b.ar10, b.ar11, b.ar12, b.ar13, b.ar14, b.ar15, b.ar16, b.aethylene FROM h JOIN b ON h.sensor = b.sensor AND h.bucket = b.bucket),
w AS (SELECT max(CASE WHEN position = 0 THEN weight END) AS w0, max(CASE WHEN position = 1 THEN weight END) AS w1, max(CASE WHEN position = 2 THEN weight END) AS w2, max(CASE WHEN position = 3 THEN weight END) AS w3, max(CASE WHEN position = 4 THEN weight END) AS w4, max(CASE WHEN position = 5 THEN weight END) AS w5, max(CASE WHEN position = 6 THEN weight END) AS w6, max(CASE WHEN position = 7 THEN weight END) AS w7, max(CASE WHEN position = 8 THEN weight END) AS w8, max(CASE WHEN position = 9 THEN weight END) AS w9, max(CASE WHEN position = 10 THEN weight END) AS w10, max(CASE WHEN position = 11 THEN weight END) AS w11, max(CASE WHEN position = 12 THEN weight END) AS w12, max(CASE WHEN position = 13 THEN weight END) AS w13, max(CASE WHEN position = 14 THEN weight END) AS w14, max(CASE WHEN position = 15 THEN weight END) AS w15, max(CASE WHEN position = 16 THEN weight END) AS w16, max(CASE WHEN position = 17 THEN weight END) AS w17, max(CASE WHEN position = 18 THEN weight END) AS w18, max(CASE WHEN position = 19 THEN weight END) AS w19, max(CASE WHEN position = 20 THEN weight END) AS w20, max(CASE WHEN position = 21 THEN weight END) AS w21, max(CASE WHEN position = 22 THEN weight END) AS w22, max(CASE WHEN position = 23 THEN weight END) AS w23, max(CASE WHEN position = 24 THEN weight END) AS w24, max(CASE WHEN position = 25 THEN weight END) AS w25, max(CASE WHEN position = 26 THEN weight END) AS w26, max(CASE WHEN position = 27 THEN weight END) AS w27, max(CASE WHEN position = 28 THEN weight END) AS w28, max(CASE WHEN position = 29 THEN weight END) AS w29, max(CASE WHEN position = 30 THEN weight END) AS w30, max(CASE WHEN position = 31 THEN weight END) AS w31, max(CASE WHEN position = 32 THEN weight END) AS w32, max(CASE WHEN position = 33 THEN weight END) AS w33, max(CASE WHEN position = 34 THEN weight END) AS w34, max(CASE WHEN position = 35 THEN weight END) AS w35, max(CASE WHEN position = 36 THEN weight END) AS w36, max(CASE WHEN position = 37 THEN weight END) AS w37, max(CASE WHEN position = 38 THEN weight END) AS w38, max(CASE WHEN position = 39 THEN weight END) AS w39, max(CASE WHEN position = 40 THEN weight END) AS w40, max(CASE WHEN position = 41 THEN weight END) AS w41, max(CASE WHEN position = 42 THEN weight END) AS w42, max(CASE WHEN position = 43 THEN weight END) AS w43, max(CASE WHEN position = 44 THEN weight END) AS w44, max(CASE WHEN position = 45 THEN weight END) AS w45, max(CASE WHEN position = 46 THEN weight END) AS w46, max(CASE WHEN position = 47 THEN weight END) AS w47, max(CASE WHEN position = 48 THEN weight END) AS w48, max(CASE WHEN position = 49 THEN weight END) AS w49, max(intercept) AS b FROM (SELECT DISTINCT position, weight, intercept FROM model_coefficients WHERE model_id = 2)),
sc AS (SELECT rows.*, CASE WHEN r1 IS NOT NULL AND NOT isnan(r1) AND r2 IS NOT NULL AND NOT isnan(r2) AND r3 IS NOT NULL AND NOT isnan(r3) AND r4 IS NOT NULL AND NOT isnan(r4) AND r5 IS NOT NULL AND NOT isnan(r5) AND r6 IS NOT NULL AND NOT isnan(r6) AND r7 IS NOT NULL AND NOT isnan(r7) AND r8 IS NOT NULL AND NOT isnan(r8) AND r9 IS NOT NULL AND NOT isnan(r9) AND r10 IS NOT NULL AND NOT isnan(r10) AND r11 IS NOT NULL AND NOT isnan(r11) AND r12 IS NOT NULL AND NOT isnan(r12) AND r13 IS NOT NULL AND NOT isnan(r13) AND r14 IS NOT NULL AND NOT isnan(r14) AND r15 IS NOT NULL AND NOT isnan(r15) AND r16 IS NOT NULL AND NOT isnan(r16) AND vr1 IS NOT NULL AND NOT isnan(vr1) AND vr2 IS NOT NULL AND NOT isnan(vr2) AND vr3 IS NOT NULL AND NOT isnan(vr3) AND vr4 IS NOT NULL AND NOT isnan(vr4) AND vr5 IS NOT NULL AND NOT isnan(vr5) AND vr6 IS NOT NULL AND NOT isnan(vr6) AND vr7 IS NOT NULL AND NOT isnan(vr7) AND vr8 IS NOT NULL AND NOT isnan(vr8) AND vr9 IS NOT NULL AND NOT isnan(vr9) AND vr10 IS NOT NULL AND NOT isnan(vr10) AND vr11 IS NOT NULL AND NOT isnan(vr11) AND vr12 IS NOT NULL AND NOT isnan(vr12) AND vr13 IS NOT NULL AND NOT isnan(vr13) AND vr14 IS NOT NULL AND NOT isnan(vr14) AND vr15 IS NOT NULL AND NOT isnan(vr15) AND vr16 IS NOT NULL AND NOT isnan(vr16) AND vethylene IS NOT NULL AND NOT isnan(vethylene) AND ar1 IS NOT NULL AND NOT isnan(ar1) AND ar2 IS NOT NULL AND NOT isnan(ar2) AND ar3 IS NOT NULL AND NOT isnan(ar3) AND ar4 IS NOT NULL AND NOT isnan(ar4) AND ar5 IS NOT NULL AND NOT isnan(ar5) AND ar6 IS NOT NULL AND NOT isnan(ar6) AND ar7 IS NOT NULL AND NOT isnan(ar7) AND ar8 IS NOT NULL AND NOT isnan(ar8) AND ar9 IS NOT NULL AND NOT isnan(ar9) AND ar10 IS NOT NULL AND NOT isnan(ar10) AND ar11 IS NOT NULL AND NOT isnan(ar11) AND ar12 IS NOT NULL AND NOT isnan(ar12) AND ar13 IS NOT NULL AND NOT isnan(ar13) AND ar14 IS NOT NULL AND NOT isnan(ar14) AND ar15 IS NOT NULL AND NOT isnan(ar15) AND ar16 IS NOT NULL AND NOT isnan(ar16) AND aethylene IS NOT NULL AND NOT isnan(aethylene) THEN w.b + w.w0 * r1 + w.w1 * r2 + w.w2 * r3 + w.w3 * r4 + w.w4 * r5 + w.w5 * r6 + w.w6 * r7 + w.w7 * r8 + w.w8 * r9 + w.w9 * r10 + w.w10 * r11 + w.w11 * r12 + w.w12 * r13 + w.w13 * r14 + w.w14 * r15 + w.w15 * r16 + w.w16 * vr1 + w.w17 * vr2 + w.w18 * vr3 + w.w19 * vr4 + w.w20 * vr5 + w.w21 * vr6 + w.w22 * vr7 + w.w23 * vr8 + w.w24 * vr9 + w.w25 * vr10 + w.w26 * vr11 + w.w27 * vr12 + w.w28 * vr13 + w.w29 * vr14 + w.w30 * vr15 + w.w31 * vr16 + w.w32 * vethylene + w.w33 * ar1 + w.w34 * ar2 + w.w35 * ar3 + w.w36 * ar4 + w.w37 * ar5 + w.w38 * ar6 + w.w39 * ar7 + w.w40 * ar8 + w.w41 * ar9 + w.w42 * ar10 + w.w43 * ar11 + w.w44 * ar12 + w.w45 * ar13 + w.w46 * ar14 + w.w47 * ar15 + w.w48 * ar16 + w.w49 * aethylene END AS prediction FROM rows CROSS JOIN w),
p AS (
  SELECT sensor, 'ethylene' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", ethylene AS value FROM sc
  UNION ALL SELECT sensor, 'r1' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r1 AS value FROM sc
  UNION ALL SELECT sensor, 'r2' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r2 AS value FROM sc
  UNION ALL SELECT sensor, 'r3' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r3 AS value FROM sc
  UNION ALL SELECT sensor, 'r4' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r4 AS value FROM sc
  UNION ALL SELECT sensor, 'r5' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r5 AS value FROM sc
  UNION ALL SELECT sensor, 'r6' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r6 AS value FROM sc
  UNION ALL SELECT sensor, 'r7' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r7 AS value FROM sc
  UNION ALL SELECT sensor, 'r8' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r8 AS value FROM sc
  UNION ALL SELECT sensor, 'r9' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r9 AS value FROM sc
  UNION ALL SELECT sensor, 'r10' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r10 AS value FROM sc
  UNION ALL SELECT sensor, 'r11' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r11 AS value FROM sc
  UNION ALL SELECT sensor, 'r12' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r12 AS value FROM sc
  UNION ALL SELECT sensor, 'r13' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r13 AS value FROM sc
  UNION ALL SELECT sensor, 'r14' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r14 AS value FROM sc
  UNION ALL SELECT sensor, 'r15' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r15 AS value FROM sc
  UNION ALL SELECT sensor, 'r16' AS metric, CAST(trunc((ts - 5) * 1000 + 1772431200000) AS BIGINT) AS "timestamp", r16 AS value FROM sc
  UNION ALL SELECT sensor, 'prediction' AS metric, CAST(trunc(ts * 1000 + 1772431200000) AS BIGINT) AS "timestamp", prediction AS value FROM sc),
reg AS (SELECT sensor, nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS region FROM sensor_sites)
SELECT p.sensor, p.metric, p."timestamp", p.value,
       CASE WHEN reg.region IS NULL THEN MAP {'SENSOR': p.sensor} ELSE MAP {'SENSOR': p.sensor, 'REGION': reg.region} END AS tags
FROM p LEFT JOIN reg USING (sensor)
WHERE p.value IS NOT NULL AND NOT isnan(p.value)
