SELECT coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_revenue, count(*)::BIGINT AS transaction_count,
       count(DISTINCT store_id)::BIGINT AS unique_stores
FROM pos_events
WHERE ingestion_time > TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 5 MINUTE AND ingestion_time <= TIMESTAMPTZ '2024-06-16 18:30:30+00'
