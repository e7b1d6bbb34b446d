WITH names AS (
    SELECT DISTINCT product_name FROM product_catalog
), years AS (
    SELECT unnest(range(2022, 2025)) AS year
), rev AS (
    SELECT year(f.sale_date) AS year, c.product_name, sum(f.quantity * f.unit_price) AS revenue
    FROM sales_fact f JOIN product_catalog c ON f.product_id = c.product_id
    GROUP BY 1, 2
), grid AS (
    SELECT y.year, n.product_name, rev.revenue
    FROM years y CROSS JOIN names n
    LEFT JOIN rev ON rev.year = y.year AND rev.product_name IS NOT DISTINCT FROM n.product_name
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY coalesce(revenue, 0) DESC) AS revenue_rank FROM grid
)
SELECT year::INTEGER AS year, product_name, revenue::DECIMAL(38, 2) AS revenue, revenue_rank::INTEGER AS revenue_rank,
       CASE WHEN revenue_rank <= 10 THEN 1 ELSE 0 END::INTEGER AS top_n_flag
FROM ranked
