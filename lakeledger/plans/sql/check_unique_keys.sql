SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS occurrences
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'bronze_txn', 'transaction_id', transaction_id, count(*) FROM bronze_txn
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'pos_events', 'event_id', event_id, count(*) FROM pos_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'fin_transactions', 'transaction_id', transaction_id, count(*) FROM fin_transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
