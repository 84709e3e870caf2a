WITH r AS (SELECT DISTINCT * FROM put_receipts),
p AS (
  SELECT batch_id, n_points,
         coalesce(CASE WHEN json_valid(reply) THEN json_type(reply) = 'OBJECT'
                   AND json_type(reply, '$.failed') IN ('UBIGINT', 'BIGINT')
                   AND json_type(reply, '$.success') IN ('UBIGINT', 'BIGINT') END, false) AS ok,
         CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.failed') AS BIGINT) END AS failed,
         CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.success') AS BIGINT) END AS success
  FROM r)
SELECT batch_id, count(*) AS n_requests, CAST(sum(n_points) AS BIGINT) AS n_points,
       CAST(sum(CASE WHEN ok THEN failed ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN ok THEN success ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS n_unparsed
FROM p GROUP BY batch_id
