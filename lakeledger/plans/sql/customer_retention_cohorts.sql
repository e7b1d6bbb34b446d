WITH used AS (
    SELECT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS m, quantity * unit_price AS revenue,
           min(year(sale_date) * 12 + month(sale_date) - 1) OVER (PARTITION BY customer_id) AS cohort
    FROM sales_fact WHERE customer_id IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_customers,
           unnest(range(cohort, (SELECT max(m) + 1 FROM used))) AS m
    FROM used GROUP BY cohort
), active AS (
    SELECT cohort, m, count(DISTINCT customer_id) AS n, sum(revenue) AS revenue FROM used GROUP BY cohort, m
)
SELECT strftime(make_date(cohort // 12, cohort % 12 + 1, 1), '%Y-%m') AS cohort_month, m - cohort AS months_since,
       cohort_customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_customers AS retention_rate, revenue
FROM grid LEFT JOIN active USING (cohort, m)
