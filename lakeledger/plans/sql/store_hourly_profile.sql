WITH once AS (
    SELECT store_id, timezone('UTC', event_timestamp) AS t, amount FROM pos_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time,
        transaction_id NULLS LAST, store_id NULLS LAST, region NULLS LAST, product_id NULLS LAST,
        product_name NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, amount NULLS LAST, currency NULLS LAST,
        payment_method NULLS LAST, cashier_id NULLS LAST, event_timestamp NULLS LAST) = 1
)
SELECT store_id, isodow(t) AS weekday, hour(t) AS hour, count(*) AS events, sum(amount) AS revenue
FROM once GROUP BY ALL
