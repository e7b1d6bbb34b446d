WITH stage AS (
    SELECT snapshot_no, customer_id, first_name, last_name, email, phone, segment, country, city FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_no, customer_id
            ORDER BY extracted_at DESC, phone ASC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
                     email NULLS LAST, segment NULLS LAST, country NULLS LAST, city NULLS LAST) AS rn
        FROM customer_snapshots
    ) WHERE rn = 1
), changes AS (
    SELECT s2.customer_id, s2.first_name, s2.last_name, s2.email, s2.phone, s2.segment, s2.country, s2.city,
           CASE WHEN s1.customer_id IS NULL THEN 'NEW'
                WHEN coalesce(s2.email <> s1.email, false) OR coalesce(s2.segment <> s1.segment, false)
                     OR coalesce(s2.country <> s1.country, false) THEN 'CHANGED'
                ELSE 'UNCHANGED' END AS change_type
    FROM (SELECT * FROM stage WHERE snapshot_no = 2) s2
    LEFT JOIN (SELECT * FROM stage WHERE snapshot_no = 1) s1 ON s1.customer_id = s2.customer_id
)
SELECT * FROM changes
