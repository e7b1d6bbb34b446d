SELECT 'bronze_txn.store_id' AS child, store_id AS value, count(*)::BIGINT AS occurrences FROM bronze_txn
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'pos_events.store_id' AS child, store_id AS value, count(*)::BIGINT AS occurrences FROM pos_events
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'sales_fact.store_id' AS child, store_id AS value, count(*)::BIGINT AS occurrences FROM sales_fact
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'access_grants.store_id' AS child, store_id AS value, count(*)::BIGINT AS occurrences FROM access_grants
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'sales_budget.store_id' AS child, store_id AS value, count(*)::BIGINT AS occurrences FROM sales_budget
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_directory WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'bronze_txn.product_id' AS child, product_id AS value, count(*)::BIGINT AS occurrences FROM bronze_txn
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'pos_events.product_id' AS child, product_id AS value, count(*)::BIGINT AS occurrences FROM pos_events
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'sales_fact.product_id' AS child, product_id AS value, count(*)::BIGINT AS occurrences FROM sales_fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'fin_transactions.customer_id' AS child, customer_id AS value, count(*)::BIGINT AS occurrences FROM fin_transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL) GROUP BY customer_id
