WITH s AS (
    SELECT file, line_no, modified_at, string_split(regexp_replace(line, '\r$', ''), ',') AS p
    FROM labelled_drops
)
SELECT file, line_no, modified_at, CAST(p[2] AS DOUBLE) AS label,
       list_transform(p[3:18], lambda x: CAST(x AS DOUBLE)) AS features
FROM s
WHERE len(p) = 18 AND list_bool_and(list_transform(p[2:18], lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')))
