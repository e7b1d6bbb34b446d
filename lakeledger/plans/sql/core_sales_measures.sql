SELECT strftime(sale_date, '%Y-%m') AS year_month,
       sum(quantity * unit_price)::DECIMAL(38, 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(DISTINCT transaction_id)::BIGINT AS total_transactions,
       CASE WHEN sum(quantity * unit_price) = 0 THEN 0.0
            ELSE sum(gross_profit)::DOUBLE / sum(quantity * unit_price)::DOUBLE END AS gross_margin_pct,
       (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS active_customers,
       CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 0.0
            ELSE sum(quantity * unit_price)::DOUBLE
                 / (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)) END
           AS avg_revenue_per_customer
FROM sales_fact
GROUP BY 1
