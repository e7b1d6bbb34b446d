WITH seg AS (
    SELECT customer_id, segment FROM (
        SELECT customer_id, segment, row_number() OVER (
            PARTITION BY customer_id ORDER BY snapshot_no DESC, extracted_at DESC, segment ASC NULLS LAST) AS rn
        FROM customer_snapshots
    ) WHERE rn = 1
), per_customer AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS txns, sum(quantity * unit_price) AS revenue
    FROM sales_fact GROUP BY 1
)
SELECT s.segment,
       count(*)::BIGINT AS active_customers,
       sum(p.revenue)::DECIMAL(38, 2) AS revenue,
       sum(p.revenue)::DOUBLE / count(*) AS avg_revenue_per_customer,
       CASE WHEN count(*) FILTER (WHERE p.txns >= 2) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE p.txns >= 2))::DOUBLE / count(*) END AS repeat_purchase_rate
FROM per_customer p LEFT JOIN seg s ON p.customer_id = s.customer_id
GROUP BY s.segment
