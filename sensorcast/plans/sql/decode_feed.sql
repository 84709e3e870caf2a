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
