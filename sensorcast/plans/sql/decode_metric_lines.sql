WITH s AS (
    SELECT line_id, source, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS tr
    FROM metric_lines
), t AS (
    SELECT *, string_split(tr, ' ') AS tok FROM s
), c AS (
    SELECT *,
           CASE WHEN tr = '' THEN 'empty'
                WHEN len(tok) < 3 THEN 'too_few_tokens'
                WHEN NOT regexp_full_match(tok[2], '[+-]?[0-9]+') OR TRY_CAST(tok[2] AS BIGINT) IS NULL THEN 'bad_timestamp'
                WHEN NOT regexp_full_match(tok[3], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity') THEN 'bad_value'
                WHEN len(tok) > 3 AND list_bool_or(list_transform(tok[4:], lambda x: NOT regexp_matches(x, '^[^=]+=[^=]+'))) THEN 'bad_tag'
           END AS reason
    FROM t
), e AS (
    SELECT line_id, line, tok,
           list_transform(tok[4:], lambda x: {'key': split_part(x, '=', 1), 'value': split_part(x, '=', 2)}) AS ent
    FROM c WHERE reason IS NULL
), pts AS (
    SELECT line_id, line, tok[1] AS metric, CAST(tok[2] AS BIGINT) AS "timestamp", CAST(tok[3] AS DOUBLE) AS value,
           map_from_entries(list_filter(ent, lambda x, i: NOT list_contains(list_transform(ent[i + 1:], lambda y: y.key), x.key))) AS tags
    FROM e
)
SELECT line_id, metric, "timestamp", value, tags FROM pts
