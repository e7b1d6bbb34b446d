WITH once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time,
            transaction_id NULLS LAST, store_id NULLS LAST, region NULLS LAST, product_id NULLS LAST,
            product_name NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, amount NULLS LAST, currency NULLS LAST,
            payment_method NULLS LAST, cashier_id NULLS LAST, event_timestamp NULLS LAST) AS rn
        FROM pos_events
    ) WHERE rn = 1
), baskets AS (
    SELECT store_id, CAST(timezone('UTC', ingestion_time) AS DATE) AS event_date, transaction_id,
           count(*) AS lines, sum(amount) AS revenue
    FROM once GROUP BY 1, 2, 3
), bands AS (
    SELECT store_id, event_date,
           CASE WHEN lines >= 4 THEN '4+' WHEN lines >= 2 THEN '2-3' ELSE '1' END AS size_band,
           count(*)::BIGINT AS baskets, sum(revenue)::DECIMAL(38, 2) AS revenue
    FROM baskets GROUP BY 1, 2, 3
)
SELECT store_id, event_date, size_band, baskets, revenue,
       baskets::DOUBLE / sum(baskets) OVER (PARTITION BY store_id, event_date) AS basket_share
FROM bands
