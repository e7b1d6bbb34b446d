WITH usable AS (
    SELECT * FROM bronze_txn
    WHERE transaction_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC NULLS LAST, landed_at DESC NULLS LAST, quantity DESC, unit_price DESC,
                 store_id ASC NULLS LAST, product_id ASC NULLS LAST, customer_id ASC NULLS LAST, region ASC NULLS LAST
    ) AS rn
    FROM usable
), silver AS (
    SELECT transaction_id, trim(store_id) AS store_id, product_id, customer_id, quantity, unit_price,
           timezone('UTC', transaction_date) AS transaction_date, upper(trim(region)) AS region,
           round(quantity * unit_price::DECIMAL(20, 8), 2)::DOUBLE AS total_amount,
           year(timezone('UTC', transaction_date))::INTEGER AS txn_year,
           month(timezone('UTC', transaction_date))::INTEGER AS txn_month,
           CAST(timezone('UTC', transaction_date) AS DATE) AS txn_date,
           TIMESTAMP '2025-01-01 00:00:00' AS silver_loaded_at
    FROM latest WHERE rn = 1
)
SELECT customer_id,
       date_diff('day', max(txn_date), (SELECT max(txn_date) FROM silver))::INTEGER AS recency_days,
       count(*)::BIGINT AS frequency,
       sum(total_amount) AS monetary_value
FROM silver
GROUP BY customer_id
