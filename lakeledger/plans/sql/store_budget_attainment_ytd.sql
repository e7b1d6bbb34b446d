WITH bud AS (
    SELECT store_id, strftime(budget_month, '%Y-%m') AS year_month, sum(budget_amount) AS budget
    FROM sales_budget GROUP BY 1, 2
), rev AS (
    SELECT store_id, strftime(sale_date, '%Y-%m') AS year_month, sum(quantity * unit_price) AS revenue
    FROM sales_fact GROUP BY 1, 2
), m AS (
    SELECT b.store_id, b.year_month, b.budget, r.revenue FROM bud b
    LEFT JOIN rev r ON r.store_id IS NOT DISTINCT FROM b.store_id AND r.year_month = b.year_month
), ytd AS (
    SELECT store_id, year_month,
           sum(coalesce(revenue, 0)) OVER (PARTITION BY store_id, substr(year_month, 1, 4) ORDER BY year_month
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_ytd,
           sum(budget) OVER (PARTITION BY store_id, substr(year_month, 1, 4) ORDER BY year_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS budget_ytd
    FROM m
)
SELECT store_id, year_month, revenue_ytd, budget_ytd,
       CASE WHEN budget_ytd IS NULL OR budget_ytd = 0 THEN NULL ELSE revenue_ytd::DOUBLE / budget_ytd::DOUBLE END AS attainment_pct
FROM ytd
