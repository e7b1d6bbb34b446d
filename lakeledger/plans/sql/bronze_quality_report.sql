SELECT
    count(*)::BIGINT AS total_rows,
    count(*) FILTER (WHERE transaction_id IS NULL OR quantity IS NULL OR unit_price IS NULL)::BIGINT AS null_rows,
    count(*) FILTER (WHERE quantity <= 0 OR unit_price <= 0)::BIGINT AS negative_rows,
    count(*) FILTER (WHERE transaction_id IS NOT NULL AND quantity > 0 AND unit_price > 0)::BIGINT AS valid_rows
FROM bronze_txn
