SELECT topic, "partition", "offset", "timestamp", key, value, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS ingest_date FROM sensor_feed
