WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time,
            transaction_id NULLS LAST, store_id NULLS LAST, region NULLS LAST, product_id NULLS LAST,
            product_name NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, amount NULLS LAST, currency NULLS LAST,
            payment_method NULLS LAST, cashier_id NULLS LAST, event_timestamp NULLS LAST) AS rn
        FROM pos_events
    ) WHERE rn = 1
)
SELECT event_id, transaction_id, store_id, region, product_id, product_name, quantity, unit_price, amount, currency,
       payment_method, cashier_id, timezone('UTC', event_timestamp) AS event_timestamp,
       timezone('UTC', ingestion_time) AS ingestion_time
FROM dedup
