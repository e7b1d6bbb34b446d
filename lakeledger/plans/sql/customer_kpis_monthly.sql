WITH per_customer AS (
    SELECT strftime(sale_date, '%Y-%m') AS year_month, customer_id,
           count(DISTINCT transaction_id) AS txns, sum(quantity * unit_price) AS revenue
    FROM sales_fact GROUP BY 1, 2
)
SELECT year_month,
       count(*)::BIGINT AS active_customers,
       count(*) FILTER (WHERE txns >= 2)::BIGINT AS repeat_customers,
       CASE WHEN count(*) FILTER (WHERE txns >= 2) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE txns >= 2))::DOUBLE / count(*) END AS repeat_purchase_rate,
       sum(revenue)::DECIMAL(38, 2) AS revenue,
       sum(revenue)::DOUBLE / count(*) AS avg_revenue_per_customer
FROM per_customer
GROUP BY year_month
