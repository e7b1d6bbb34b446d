SELECT c.category, d.region, year(f.sale_date)::INTEGER AS year,
       sum(f.quantity * f.unit_price)::DECIMAL(38, 2) AS total_revenue,
       sum(f.quantity)::BIGINT AS total_units,
       count(DISTINCT f.transaction_id)::BIGINT AS total_transactions,
       CASE WHEN sum(f.quantity * f.unit_price) = 0 THEN 0.0
            ELSE sum(f.gross_profit)::DOUBLE / sum(f.quantity * f.unit_price)::DOUBLE END AS gross_margin_pct,
       (count(DISTINCT f.customer_id) + max(CASE WHEN f.customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS active_customers
FROM sales_fact f
LEFT JOIN product_catalog c ON f.product_id = c.product_id
LEFT JOIN store_directory d ON f.store_id = d.store_id
GROUP BY 1, 2, 3
