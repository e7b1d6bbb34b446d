WITH usable AS (
    SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, CAST(timezone('UTC', transaction_date) AS DATE) AS txn_date,
           round(quantity * unit_price::DECIMAL(20, 8), 2)::DECIMAL(28, 2) AS amount
    FROM bronze_txn WHERE transaction_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), versions AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY transaction_id, landed_date
        ORDER BY transaction_date DESC NULLS LAST, landed_at DESC NULLS LAST, quantity DESC, unit_price DESC,
                 store_id NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, region NULLS LAST) = 1
), valid AS (
    SELECT txn_date, amount, landed_date AS since,
           lead(landed_date) OVER (PARTITION BY transaction_id ORDER BY landed_date) AS until
    FROM versions
), changes AS (
    SELECT txn_date, since AS landed_date, 1 AS n, amount FROM valid
    UNION ALL SELECT txn_date, until, -1, -amount FROM valid WHERE until IS NOT NULL
), states AS (
    SELECT txn_date, landed_date, sum(n) AS n, sum(amount) AS revenue_change FROM changes GROUP BY ALL
    HAVING sum(n) <> 0 OR sum(amount) <> 0
)
SELECT txn_date, landed_date, sum(n) OVER so_far AS transactions, sum(revenue_change) OVER so_far AS revenue, revenue_change
FROM states WINDOW so_far AS (PARTITION BY txn_date ORDER BY landed_date)
