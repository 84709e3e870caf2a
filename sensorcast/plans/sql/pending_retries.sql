WITH r AS (SELECT DISTINCT * FROM put_receipts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, shard, chunk ORDER BY attempt DESC, sent_at DESC, receipt_id DESC) AS rn,
         bool_or(coalesce(status IN (200, 204), false)) OVER (PARTITION BY batch_id, shard, chunk) AS delivered
  FROM r)
SELECT batch_id, shard, chunk, attempt, status, endpoint, sent_at FROM ranked
WHERE rn = 1 AND NOT delivered AND (status IS NULL OR status IN (408, 500, 503))
