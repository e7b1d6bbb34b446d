SELECT store_id, region, sum(amount)::DECIMAL(38, 2) AS revenue, count(*)::BIGINT AS txn_count
FROM pos_events
WHERE ingestion_time > TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 1 HOUR AND ingestion_time <= TIMESTAMPTZ '2024-06-16 18:30:30+00'
GROUP BY store_id, region
ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST, region ASC NULLS LAST
