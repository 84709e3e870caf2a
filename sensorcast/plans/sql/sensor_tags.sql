WITH s AS (
  SELECT sensor, region, extra_tags,
         nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS reg
  FROM sensor_sites),
e AS (
  SELECT sensor,
         list_transform(list_filter(extra_tags, lambda t: contains(t, '=')),
                        lambda t: {'key': split_part(t, '=', 1), 'value': substr(t, strpos(t, '=') + 1)})
         || [{'key': 'SENSOR', 'value': sensor}]
         || CASE WHEN reg IS NULL THEN [] ELSE [{'key': 'REGION', 'value': reg}] END AS ent
  FROM s),
k AS (
  SELECT sensor, list_filter(ent, lambda x, i: NOT list_contains(list_transform(ent[i + 1:], lambda y: y.key), x.key)) AS kept FROM e)
SELECT sensor, map_from_entries(kept) AS tags, CAST(len(kept) AS INTEGER) AS n_tags FROM k
