SELECT transaction_id, store_id, product_id, customer_id, quantity, unit_price,
       timezone('UTC', transaction_date) AS transaction_date, region, timezone('UTC', landed_at) AS landed_at
FROM bronze_txn
WHERE transaction_id IS NOT NULL AND quantity > 0 AND unit_price > 0
