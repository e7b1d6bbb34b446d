SELECT f.* FROM sales_fact f
WHERE EXISTS (
    SELECT 1 FROM access_grants WHERE lower(trim(email)) = 'exec1@corp.example' AND role = 'Executive'
)
