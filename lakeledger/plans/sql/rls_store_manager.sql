SELECT f.* FROM sales_fact f
WHERE f.store_id IN (
    SELECT store_id FROM access_grants
    WHERE lower(trim(email)) = 'sm.st0001@corp.example' AND role = 'StoreManager' AND store_id IS NOT NULL
)
