WITH lines AS (SELECT * FROM sales_fact), yearly AS (
    SELECT year(f.sale_date) AS year, d.region,
           sum(f.quantity * f.unit_price) AS revenue, sum(f.gross_profit) AS profit, sum(f.quantity) AS units
    FROM lines f JOIN store_directory d ON f.store_id = d.store_id
    GROUP BY 1, 2
), joined AS (
    SELECT cur.*, prev.revenue AS revenue_ly,
           CASE WHEN prev.revenue IS NULL OR prev.revenue = 0 THEN NULL
                ELSE (coalesce(cur.revenue, 0) - prev.revenue)::DOUBLE / prev.revenue::DOUBLE END AS yoy_pct
    FROM yearly cur LEFT JOIN yearly prev ON prev.region = cur.region AND prev.year = cur.year - 1
)
SELECT year::INTEGER AS year, region, revenue::DECIMAL(38, 2) AS revenue,
       CASE WHEN revenue = 0 THEN 0.0 ELSE profit::DOUBLE / revenue::DOUBLE END AS gross_margin_pct,
       units::BIGINT AS units, revenue_ly::DECIMAL(38, 2) AS revenue_ly, yoy_pct,
       CASE WHEN coalesce(yoy_pct, 0) >= 0.10 THEN '↑ Strong'
            WHEN coalesce(yoy_pct, 0) >= 0 THEN '↑ Positive'
            WHEN coalesce(yoy_pct, 0) >= -0.05 THEN '↓ Slight Decline'
            ELSE '↓ Decline' END AS kpi_status
FROM joined
WHERE year BETWEEN 2022 AND 2024
