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
 AND CAST(round(y.ts * 1e6) AS BIGINT) = CAST(round(h.ts * 1e6) AS BIGINT) + 5000000),
u AS (SELECT * FROM tr WHERE r1 IS NOT NULL AND NOT isnan(r1) AND r2 IS NOT NULL AND NOT isnan(r2) AND r3 IS NOT NULL AND NOT isnan(r3) AND r4 IS NOT NULL AND NOT isnan(r4) AND r5 IS NOT NULL AND NOT isnan(r5) AND r6 IS NOT NULL AND NOT isnan(r6) AND r7 IS NOT NULL AND NOT isnan(r7) AND r8 IS NOT NULL AND NOT isnan(r8) AND r9 IS NOT NULL AND NOT isnan(r9) AND r10 IS NOT NULL AND NOT isnan(r10) AND r11 IS NOT NULL AND NOT isnan(r11) AND r12 IS NOT NULL AND NOT isnan(r12) AND r13 IS NOT NULL AND NOT isnan(r13) AND r14 IS NOT NULL AND NOT isnan(r14) AND r15 IS NOT NULL AND NOT isnan(r15) AND r16 IS NOT NULL AND NOT isnan(r16) AND vr1 IS NOT NULL AND NOT isnan(vr1) AND vr2 IS NOT NULL AND NOT isnan(vr2) AND vr3 IS NOT NULL AND NOT isnan(vr3) AND vr4 IS NOT NULL AND NOT isnan(vr4) AND vr5 IS NOT NULL AND NOT isnan(vr5) AND vr6 IS NOT NULL AND NOT isnan(vr6) AND vr7 IS NOT NULL AND NOT isnan(vr7) AND vr8 IS NOT NULL AND NOT isnan(vr8) AND vr9 IS NOT NULL AND NOT isnan(vr9) AND vr10 IS NOT NULL AND NOT isnan(vr10) AND vr11 IS NOT NULL AND NOT isnan(vr11) AND vr12 IS NOT NULL AND NOT isnan(vr12) AND vr13 IS NOT NULL AND NOT isnan(vr13) AND vr14 IS NOT NULL AND NOT isnan(vr14) AND vr15 IS NOT NULL AND NOT isnan(vr15) AND vr16 IS NOT NULL AND NOT isnan(vr16) AND vethylene IS NOT NULL AND NOT isnan(vethylene) AND ar1 IS NOT NULL AND NOT isnan(ar1) AND ar2 IS NOT NULL AND NOT isnan(ar2) AND ar3 IS NOT NULL AND NOT isnan(ar3) AND ar4 IS NOT NULL AND NOT isnan(ar4) AND ar5 IS NOT NULL AND NOT isnan(ar5) AND ar6 IS NOT NULL AND NOT isnan(ar6) AND ar7 IS NOT NULL AND NOT isnan(ar7) AND ar8 IS NOT NULL AND NOT isnan(ar8) AND ar9 IS NOT NULL AND NOT isnan(ar9) AND ar10 IS NOT NULL AND NOT isnan(ar10) AND ar11 IS NOT NULL AND NOT isnan(ar11) AND ar12 IS NOT NULL AND NOT isnan(ar12) AND ar13 IS NOT NULL AND NOT isnan(ar13) AND ar14 IS NOT NULL AND NOT isnan(ar14) AND ar15 IS NOT NULL AND NOT isnan(ar15) AND ar16 IS NOT NULL AND NOT isnan(ar16) AND aethylene IS NOT NULL AND NOT isnan(aethylene) AND label IS NOT NULL AND NOT isnan(label)),
agg AS (SELECT count(*) AS n, avg(r1) AS avg_0, stddev_samp(r1) AS sd_0, avg(r2) AS avg_1, stddev_samp(r2) AS sd_1, avg(r3) AS avg_2, stddev_samp(r3) AS sd_2, avg(r4) AS avg_3, stddev_samp(r4) AS sd_3, avg(r5) AS avg_4, stddev_samp(r5) AS sd_4, avg(r6) AS avg_5, stddev_samp(r6) AS sd_5, avg(r7) AS avg_6, stddev_samp(r7) AS sd_6, avg(r8) AS avg_7, stddev_samp(r8) AS sd_7, avg(r9) AS avg_8, stddev_samp(r9) AS sd_8, avg(r10) AS avg_9, stddev_samp(r10) AS sd_9, avg(r11) AS avg_10, stddev_samp(r11) AS sd_10, avg(r12) AS avg_11, stddev_samp(r12) AS sd_11, avg(r13) AS avg_12, stddev_samp(r13) AS sd_12, avg(r14) AS avg_13, stddev_samp(r14) AS sd_13, avg(r15) AS avg_14, stddev_samp(r15) AS sd_14, avg(r16) AS avg_15, stddev_samp(r16) AS sd_15, avg(vr1) AS avg_16, stddev_samp(vr1) AS sd_16, avg(vr2) AS avg_17, stddev_samp(vr2) AS sd_17, avg(vr3) AS avg_18, stddev_samp(vr3) AS sd_18, avg(vr4) AS avg_19, stddev_samp(vr4) AS sd_19, avg(vr5) AS avg_20, stddev_samp(vr5) AS sd_20, avg(vr6) AS avg_21, stddev_samp(vr6) AS sd_21, avg(vr7) AS avg_22, stddev_samp(vr7) AS sd_22, avg(vr8) AS avg_23, stddev_samp(vr8) AS sd_23, avg(vr9) AS avg_24, stddev_samp(vr9) AS sd_24, avg(vr10) AS avg_25, stddev_samp(vr10) AS sd_25, avg(vr11) AS avg_26, stddev_samp(vr11) AS sd_26, avg(vr12) AS avg_27, stddev_samp(vr12) AS sd_27, avg(vr13) AS avg_28, stddev_samp(vr13) AS sd_28, avg(vr14) AS avg_29, stddev_samp(vr14) AS sd_29, avg(vr15) AS avg_30, stddev_samp(vr15) AS sd_30, avg(vr16) AS avg_31, stddev_samp(vr16) AS sd_31, avg(vethylene) AS avg_32, stddev_samp(vethylene) AS sd_32, avg(ar1) AS avg_33, stddev_samp(ar1) AS sd_33, avg(ar2) AS avg_34, stddev_samp(ar2) AS sd_34, avg(ar3) AS avg_35, stddev_samp(ar3) AS sd_35, avg(ar4) AS avg_36, stddev_samp(ar4) AS sd_36, avg(ar5) AS avg_37, stddev_samp(ar5) AS sd_37, avg(ar6) AS avg_38, stddev_samp(ar6) AS sd_38, avg(ar7) AS avg_39, stddev_samp(ar7) AS sd_39, avg(ar8) AS avg_40, stddev_samp(ar8) AS sd_40, avg(ar9) AS avg_41, stddev_samp(ar9) AS sd_41, avg(ar10) AS avg_42, stddev_samp(ar10) AS sd_42, avg(ar11) AS avg_43, stddev_samp(ar11) AS sd_43, avg(ar12) AS avg_44, stddev_samp(ar12) AS sd_44, avg(ar13) AS avg_45, stddev_samp(ar13) AS sd_45, avg(ar14) AS avg_46, stddev_samp(ar14) AS sd_46, avg(ar15) AS avg_47, stddev_samp(ar15) AS sd_47, avg(ar16) AS avg_48, stddev_samp(ar16) AS sd_48, avg(aethylene) AS avg_49, stddev_samp(aethylene) AS sd_49, avg(label) AS avg_50, stddev_samp(label) AS sd_50 FROM u)
SELECT 'r1' AS name, 0 AS position, n, avg_0 AS mean, sd_0 AS stddev FROM agg
UNION ALL SELECT 'r2' AS name, 1 AS position, n, avg_1 AS mean, sd_1 AS stddev FROM agg
UNION ALL SELECT 'r3' AS name, 2 AS position, n, avg_2 AS mean, sd_2 AS stddev FROM agg
UNION ALL SELECT 'r4' AS name, 3 AS position, n, avg_3 AS mean, sd_3 AS stddev FROM agg
UNION ALL SELECT 'r5' AS name, 4 AS position, n, avg_4 AS mean, sd_4 AS stddev FROM agg
UNION ALL SELECT 'r6' AS name, 5 AS position, n, avg_5 AS mean, sd_5 AS stddev FROM agg
UNION ALL SELECT 'r7' AS name, 6 AS position, n, avg_6 AS mean, sd_6 AS stddev FROM agg
UNION ALL SELECT 'r8' AS name, 7 AS position, n, avg_7 AS mean, sd_7 AS stddev FROM agg
UNION ALL SELECT 'r9' AS name, 8 AS position, n, avg_8 AS mean, sd_8 AS stddev FROM agg
UNION ALL SELECT 'r10' AS name, 9 AS position, n, avg_9 AS mean, sd_9 AS stddev FROM agg
UNION ALL SELECT 'r11' AS name, 10 AS position, n, avg_10 AS mean, sd_10 AS stddev FROM agg
UNION ALL SELECT 'r12' AS name, 11 AS position, n, avg_11 AS mean, sd_11 AS stddev FROM agg
UNION ALL SELECT 'r13' AS name, 12 AS position, n, avg_12 AS mean, sd_12 AS stddev FROM agg
UNION ALL SELECT 'r14' AS name, 13 AS position, n, avg_13 AS mean, sd_13 AS stddev FROM agg
UNION ALL SELECT 'r15' AS name, 14 AS position, n, avg_14 AS mean, sd_14 AS stddev FROM agg
UNION ALL SELECT 'r16' AS name, 15 AS position, n, avg_15 AS mean, sd_15 AS stddev FROM agg
UNION ALL SELECT 'vr1' AS name, 16 AS position, n, avg_16 AS mean, sd_16 AS stddev FROM agg
UNION ALL SELECT 'vr2' AS name, 17 AS position, n, avg_17 AS mean, sd_17 AS stddev FROM agg
UNION ALL SELECT 'vr3' AS name, 18 AS position, n, avg_18 AS mean, sd_18 AS stddev FROM agg
UNION ALL SELECT 'vr4' AS name, 19 AS position, n, avg_19 AS mean, sd_19 AS stddev FROM agg
UNION ALL SELECT 'vr5' AS name, 20 AS position, n, avg_20 AS mean, sd_20 AS stddev FROM agg
UNION ALL SELECT 'vr6' AS name, 21 AS position, n, avg_21 AS mean, sd_21 AS stddev FROM agg
UNION ALL SELECT 'vr7' AS name, 22 AS position, n, avg_22 AS mean, sd_22 AS stddev FROM agg
UNION ALL SELECT 'vr8' AS name, 23 AS position, n, avg_23 AS mean, sd_23 AS stddev FROM agg
UNION ALL SELECT 'vr9' AS name, 24 AS position, n, avg_24 AS mean, sd_24 AS stddev FROM agg
UNION ALL SELECT 'vr10' AS name, 25 AS position, n, avg_25 AS mean, sd_25 AS stddev FROM agg
UNION ALL SELECT 'vr11' AS name, 26 AS position, n, avg_26 AS mean, sd_26 AS stddev FROM agg
UNION ALL SELECT 'vr12' AS name, 27 AS position, n, avg_27 AS mean, sd_27 AS stddev FROM agg
UNION ALL SELECT 'vr13' AS name, 28 AS position, n, avg_28 AS mean, sd_28 AS stddev FROM agg
UNION ALL SELECT 'vr14' AS name, 29 AS position, n, avg_29 AS mean, sd_29 AS stddev FROM agg
UNION ALL SELECT 'vr15' AS name, 30 AS position, n, avg_30 AS mean, sd_30 AS stddev FROM agg
UNION ALL SELECT 'vr16' AS name, 31 AS position, n, avg_31 AS mean, sd_31 AS stddev FROM agg
UNION ALL SELECT 'vethylene' AS name, 32 AS position, n, avg_32 AS mean, sd_32 AS stddev FROM agg
UNION ALL SELECT 'ar1' AS name, 33 AS position, n, avg_33 AS mean, sd_33 AS stddev FROM agg
UNION ALL SELECT 'ar2' AS name, 34 AS position, n, avg_34 AS mean, sd_34 AS stddev FROM agg
UNION ALL SELECT 'ar3' AS name, 35 AS position, n, avg_35 AS mean, sd_35 AS stddev FROM agg
UNION ALL SELECT 'ar4' AS name, 36 AS position, n, avg_36 AS mean, sd_36 AS stddev FROM agg
UNION ALL SELECT 'ar5' AS name, 37 AS position, n, avg_37 AS mean, sd_37 AS stddev FROM agg
UNION ALL SELECT 'ar6' AS name, 38 AS position, n, avg_38 AS mean, sd_38 AS stddev FROM agg
UNION ALL SELECT 'ar7' AS name, 39 AS position, n, avg_39 AS mean, sd_39 AS stddev FROM agg
UNION ALL SELECT 'ar8' AS name, 40 AS position, n, avg_40 AS mean, sd_40 AS stddev FROM agg
UNION ALL SELECT 'ar9' AS name, 41 AS position, n, avg_41 AS mean, sd_41 AS stddev FROM agg
UNION ALL SELECT 'ar10' AS name, 42 AS position, n, avg_42 AS mean, sd_42 AS stddev FROM agg
UNION ALL SELECT 'ar11' AS name, 43 AS position, n, avg_43 AS mean, sd_43 AS stddev FROM agg
UNION ALL SELECT 'ar12' AS name, 44 AS position, n, avg_44 AS mean, sd_44 AS stddev FROM agg
UNION ALL SELECT 'ar13' AS name, 45 AS position, n, avg_45 AS mean, sd_45 AS stddev FROM agg
UNION ALL SELECT 'ar14' AS name, 46 AS position, n, avg_46 AS mean, sd_46 AS stddev FROM agg
UNION ALL SELECT 'ar15' AS name, 47 AS position, n, avg_47 AS mean, sd_47 AS stddev FROM agg
UNION ALL SELECT 'ar16' AS name, 48 AS position, n, avg_48 AS mean, sd_48 AS stddev FROM agg
UNION ALL SELECT 'aethylene' AS name, 49 AS position, n, avg_49 AS mean, sd_49 AS stddev FROM agg
UNION ALL SELECT 'label' AS name, 50 AS position, n, avg_50 AS mean, sd_50 AS stddev FROM agg
