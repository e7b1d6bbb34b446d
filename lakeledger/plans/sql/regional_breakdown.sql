SELECT CASE GROUPING(d.region, f.store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       d.region, f.store_id,
       sum(f.quantity * f.unit_price)::DECIMAL(38, 2) AS revenue,
       sum(f.quantity)::BIGINT AS units,
       count(DISTINCT f.transaction_id)::BIGINT AS transactions
FROM sales_fact f LEFT JOIN store_directory d ON f.store_id = d.store_id
GROUP BY ROLLUP (d.region, f.store_id)
