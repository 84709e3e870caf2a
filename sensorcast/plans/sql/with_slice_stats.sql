WITH dec AS (
WITH s AS (
    SELECT topic, "partition", "offset", "timestamp", key, value, string_split(value, ',') AS p
    FROM sensor_feed
), t AS (
    SELECT *, list_transform(p[1:18], lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS f
    FROM s
), d AS (
    SELECT *,
           value IS NOT NULL AND len(p) >= 18
             AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'))) AS ok
    FROM t
)
SELECT topic, "partition", "offset", "timestamp",
       lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) AS sensor,
       CAST(f[1] AS DOUBLE) AS ts,
       CAST(f[2] AS DOUBLE) AS ethylene,
       CAST(f[3] AS DOUBLE) AS r1,
       CAST(f[4] AS DOUBLE) AS r2,
       CAST(f[5] AS DOUBLE) AS r3,
       CAST(f[6] AS DOUBLE) AS r4,
       CAST(f[7] AS DOUBLE) AS r5,
       CAST(f[8] AS DOUBLE) AS r6,
       CAST(f[9] AS DOUBLE) AS r7,
       CAST(f[10] AS DOUBLE) AS r8,
       CAST(f[11] AS DOUBLE) AS r9,
       CAST(f[12] AS DOUBLE) AS r10,
       CAST(f[13] AS DOUBLE) AS r11,
       CAST(f[14] AS DOUBLE) AS r12,
       CAST(f[15] AS DOUBLE) AS r13,
       CAST(f[16] AS DOUBLE) AS r14,
       CAST(f[17] AS DOUBLE) AS r15,
       CAST(f[18] AS DOUBLE) AS r16
FROM d WHERE ok
), sl AS (SELECT *, CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS slice FROM dec),
st AS (
SELECT sensor, slice, count(*) AS n_rows,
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
FROM sl GROUP BY 1, 2)
SELECT sl.topic, sl."partition", sl."offset", sl.sensor, sl.slice, sl.ts, sl.ethylene, sl.r1, sl.r2, sl.r3, sl.r4, sl.r5, sl.r6, sl.r7, sl.r8, sl.r9, sl.r10, sl.r11, sl.r12, sl.r13, sl.r14, sl.r15, sl.r16, st.vr1, st.vr2, st.vr3, st.vr4, st.vr5, st.vr6, st.vr7, st.vr8, st.vr9, st.vr10, st.vr11, st.vr12, st.vr13, st.vr14, st.vr15, st.vr16, st.vethylene, st.ar1, st.ar2, st.ar3, st.ar4, st.ar5, st.ar6, st.ar7, st.ar8, st.ar9, st.ar10, st.ar11, st.ar12, st.ar13, st.ar14, st.ar15, st.ar16, st.aethylene
FROM sl JOIN st ON sl.sensor IS NOT DISTINCT FROM st.sensor AND sl.slice = st.slice
