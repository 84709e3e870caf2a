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
SELECT topic, "partition", "offset", "timestamp", key, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN len(p) < 18 THEN 'too_few_fields'
            ELSE 'not_a_number' END AS reason,
       CASE WHEN value IS NULL OR len(p) < 18 THEN NULL
            ELSE CAST(list_position(list_transform(f, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')), true) AS INTEGER) END AS bad_field
FROM d WHERE NOT ok OR ok IS NULL
