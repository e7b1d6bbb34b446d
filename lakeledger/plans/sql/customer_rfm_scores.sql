WITH usable AS (
    SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS txn_date,
           round(quantity * unit_price::DECIMAL(20, 8), 2)::DECIMAL(28, 2) AS total_amount
    FROM bronze_txn WHERE transaction_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), silver AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY transaction_date DESC NULLS LAST, landed_at DESC NULLS LAST, quantity DESC, unit_price DESC,
                 store_id NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, region NULLS LAST) = 1
), customers AS (
    SELECT customer_id, (SELECT max(txn_date) FROM silver) - max(txn_date) AS recency_days, count(*) AS frequency,
           sum(total_amount) AS monetary_value
    FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary_value,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // count(*) OVER () AS monetary_score
FROM customers
