WITH rev AS (
    SELECT store_id, strftime(sale_date, '%Y-%m') AS year_month, sum(quantity * unit_price) AS revenue
    FROM sales_fact GROUP BY 1, 2
), bud AS (
    SELECT store_id, strftime(budget_month, '%Y-%m') AS year_month, sum(budget_amount) AS budget
    FROM sales_budget GROUP BY 1, 2
)
SELECT coalesce(r.store_id, b.store_id) AS store_id,
       coalesce(r.year_month, b.year_month) AS year_month,
       r.revenue::DECIMAL(38, 2) AS revenue,
       b.budget::DECIMAL(38, 2) AS budget,
       CASE WHEN b.budget IS NULL OR b.budget = 0 THEN NULL
            ELSE (coalesce(r.revenue, 0) - b.budget)::DOUBLE / b.budget::DOUBLE END AS vs_budget_pct
FROM rev r FULL OUTER JOIN bud b ON r.store_id = b.store_id AND r.year_month = b.year_month
