SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records
FROM sensor_feed
WHERE value IS NOT NULL
GROUP BY topic, "partition", value
HAVING count(*) >= 2
