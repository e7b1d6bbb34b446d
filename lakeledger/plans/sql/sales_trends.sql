WITH months AS (
    SELECT strftime(m, '%Y-%m') AS ym, year(m) AS y, quarter(m) AS q, year(m) * 12 + month(m) - 1 AS mi
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(m)
), rev AS (
    SELECT strftime(sale_date, '%Y-%m') AS ym, sum(quantity * unit_price) AS revenue FROM sales_fact GROUP BY 1
), p AS (
    SELECT m.ym AS year_month, m.mi,
           rev.revenue::DECIMAL(38, 2) AS revenue,
           sum(rev.revenue) OVER (PARTITION BY m.y ORDER BY m.mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_ytd,
           sum(rev.revenue) OVER (PARTITION BY m.y, m.q ORDER BY m.mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_qtd,
           sum(rev.revenue) OVER (ORDER BY m.mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS revenue_3m,
           sum(rev.revenue) OVER (ORDER BY m.mi RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)::DECIMAL(38, 2) AS revenue_ly
    FROM months m LEFT JOIN rev ON rev.ym = m.ym
)
SELECT year_month, revenue, revenue_ytd, revenue_qtd, revenue_3m, revenue_ly,
       CASE WHEN revenue_ly IS NULL OR revenue_ly = 0 THEN NULL
            ELSE (coalesce(revenue, 0) - revenue_ly)::DOUBLE / revenue_ly::DOUBLE END AS yoy_pct
FROM p ORDER BY mi
