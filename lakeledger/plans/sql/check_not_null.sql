WITH counts AS (
    SELECT 'pos_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'pos_events' AS table_name, 'event_timestamp' AS column_name, count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS failures FROM pos_events
    UNION ALL SELECT 'bronze_txn' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS failures FROM bronze_txn
    UNION ALL SELECT 'bronze_txn' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS failures FROM bronze_txn
    UNION ALL SELECT 'bronze_txn' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS failures FROM bronze_txn
    UNION ALL SELECT 'fin_transactions' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS failures FROM fin_transactions
    UNION ALL SELECT 'fin_transactions' AS table_name, 'exchange_rate' AS column_name, count(*) FILTER (WHERE exchange_rate IS NULL)::BIGINT AS failures FROM fin_transactions
)
SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
