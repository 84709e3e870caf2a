SELECT sensor, CAST(floor(ts / 5) AS BIGINT) AS bucket, count(*) AS n_rows,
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
FROM sensor_history WHERE ts IS NOT NULL
GROUP BY 1, 2
