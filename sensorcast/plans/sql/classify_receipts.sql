WITH r AS (SELECT DISTINCT * FROM put_receipts)
SELECT receipt_id, batch_id, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status IN (200, 204) THEN 'success'
            WHEN status = 400 THEN 'bad_request'
            WHEN status = 404 THEN 'not_found'
            WHEN status = 405 THEN 'method_not_allowed'
            WHEN status = 406 THEN 'not_acceptable'
            WHEN status = 408 THEN 'timeout'
            WHEN status = 413 THEN 'too_large'
            WHEN status = 500 THEN 'server_error'
            WHEN status = 501 THEN 'not_implemented'
            WHEN status = 503 THEN 'unavailable'
            ELSE 'unknown' END AS outcome,
       status IS NULL OR status IN (408, 500, 503) AS retryable
FROM r
