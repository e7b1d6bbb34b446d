SELECT f.* FROM sales_fact f
WHERE f.store_id IN (
    SELECT d.store_id FROM store_directory d
    WHERE d.region = (
        SELECT min(region) FROM access_grants
        WHERE lower(trim(email)) = 'rm.north@corp.example' AND role = 'RegionalManager'
        HAVING count(DISTINCT region) = 1
    )
)
