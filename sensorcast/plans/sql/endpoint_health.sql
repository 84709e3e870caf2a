WITH r AS (SELECT DISTINCT * FROM put_receipts)
SELECT endpoint, date_trunc('minute', sent_at) AS minute, count(*) AS n_requests,
       count(*) FILTER (WHERE status IN (200, 204)) AS n_success,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 204)) AS n_failed,
       CAST(sum(n_points) AS BIGINT) AS n_points, count(*) FILTER (WHERE attempt > 1) AS n_retries
FROM r GROUP BY 1, 2
