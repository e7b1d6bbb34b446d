SELECT customer_id, first_name, last_name, email, phone, segment, country, city FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY extracted_at DESC, phone ASC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST,
                 segment NULLS LAST, country NULLS LAST, city NULLS LAST) AS rn
    FROM customer_snapshots WHERE snapshot_no = 3
) WHERE rn = 1
