SELECT store_id, date_trunc('hour', timezone('UTC', ingestion_time)) AS ingestion_hour,
       count(*)::BIGINT AS late_events,
       max(floor(epoch_us(ingestion_time - event_timestamp) / 1000000))::BIGINT AS max_lag_seconds
FROM pos_events
WHERE epoch_us(ingestion_time - event_timestamp) > 600000000
GROUP BY 1, 2
