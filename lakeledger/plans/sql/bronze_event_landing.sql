SELECT feed_offset, timezone('UTC', ingestion_time) AS ingestion_time, body,
       'event_feed' AS source_name, TIMESTAMP '2025-01-01 00:00:00' AS bronze_loaded_at
FROM event_feed
