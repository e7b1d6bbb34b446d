WITH months AS (
    SELECT strftime(m, '%Y-%m') AS ym, year(m) AS y, quarter(m) AS q, year(m) * 12 + month(m) - 1 AS mi
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(m)
), regions AS (
    SELECT DISTINCT region FROM store_directory
), rev AS (
    SELECT d.region, strftime(f.sale_date, '%Y-%m') AS ym, sum(f.quantity * f.unit_price) AS revenue
    FROM sales_fact f JOIN store_directory d ON f.store_id = d.store_id
    GROUP BY 1, 2
), grid AS (
    SELECT r.region, m.ym, m.y, m.q, m.mi, rev.revenue
    FROM regions r CROSS JOIN months m
    LEFT JOIN rev ON rev.region = r.region AND rev.ym = m.ym
), periods AS (
    SELECT region, ym AS year_month, mi,
           revenue::DECIMAL(38, 2) AS revenue,
           sum(revenue) OVER (PARTITION BY region, y ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_ytd,
           sum(revenue) OVER (PARTITION BY region, y, q ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_qtd,
           revenue::DECIMAL(38, 2) AS revenue_mtd,
           sum(revenue) OVER (PARTITION BY region ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_3m,
           sum(revenue) OVER (PARTITION BY region ORDER BY mi RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)::DECIMAL(38, 2) AS revenue_ly
    FROM grid
)
SELECT region, year_month, revenue, revenue_ytd, revenue_qtd, revenue_mtd, revenue_3m FROM periods
