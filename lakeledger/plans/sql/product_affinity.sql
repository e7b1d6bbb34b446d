WITH held AS (
    SELECT DISTINCT transaction_id, product_id FROM sales_fact WHERE quantity > 0
), single AS (
    SELECT product_id, count(*) AS n FROM held GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, pairs.n AS baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       pairs.n / a.n AS confidence_ab, pairs.n / b.n AS confidence_ba,
       pairs.n::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
