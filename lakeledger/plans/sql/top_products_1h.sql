SELECT product_id, product_name, sum(quantity)::BIGINT AS units_sold, sum(amount)::DECIMAL(38, 2) AS revenue
FROM pos_events
WHERE ingestion_time > TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 1 HOUR AND ingestion_time <= TIMESTAMPTZ '2024-06-16 18:30:30+00'
GROUP BY product_id, product_name
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT 10
