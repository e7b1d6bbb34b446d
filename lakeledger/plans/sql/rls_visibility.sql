WITH g AS (
    SELECT lower(trim(email)) AS email, region, role, store_id FROM access_grants
), users AS (
    SELECT email, string_agg(DISTINCT role, ',' ORDER BY role) AS roles,
           count(DISTINCT region) FILTER (WHERE role = 'RegionalManager') AS rm_regions,
           bool_or(role = 'Executive') AS is_exec
    FROM g GROUP BY email
), store_rev AS (
    SELECT d.store_id, sum(f.quantity * f.unit_price) AS revenue
    FROM store_directory d LEFT JOIN sales_fact f ON f.store_id = d.store_id
    GROUP BY d.store_id
), pairs AS (
    SELECT u.email, d.store_id FROM users u JOIN store_directory d ON u.is_exec
    UNION
    SELECT g.email, d.store_id FROM g JOIN users u ON u.email = g.email AND u.rm_regions = 1
        JOIN store_directory d ON d.region = g.region
    WHERE g.role = 'RegionalManager'
    UNION
    SELECT g.email, d.store_id FROM g JOIN store_directory d ON d.store_id = g.store_id
    WHERE g.role = 'StoreManager'
), vis AS (
    SELECT p.email, count(*) AS n, sum(s.revenue) AS revenue
    FROM pairs p JOIN store_rev s ON s.store_id = p.store_id GROUP BY p.email
)
SELECT u.email, u.roles, coalesce(v.n, 0)::BIGINT AS visible_stores, v.revenue::DECIMAL(38, 2) AS visible_revenue,
       CASE WHEN u.rm_regions > 1 THEN 'CONFLICT' WHEN coalesce(v.n, 0) = 0 THEN 'NO_ACCESS' ELSE 'OK' END AS status
FROM users u LEFT JOIN vis v ON v.email = u.email
