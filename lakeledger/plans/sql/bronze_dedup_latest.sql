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
)
SELECT transaction_id, store_id, product_id, customer_id, quantity, unit_price,
       timezone('UTC', transaction_date) AS transaction_date, region, timezone('UTC', landed_at) AS landed_at
FROM latest WHERE rn = 1
