WITH stage AS (
    SELECT snapshot_no, customer_id, first_name, last_name, email, phone, segment, country, city FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_no, customer_id
            ORDER BY extracted_at DESC, phone ASC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
                     email NULLS LAST, segment NULLS LAST, country NULLS LAST, city NULLS LAST) AS rn
        FROM customer_snapshots
    ) WHERE rn = 1
), steps AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2024-01-01 00:00:00'), (2, TIMESTAMP '2024-04-01 00:00:00'),
                          (3, TIMESTAMP '2024-07-01 00:00:00')) AS t(snapshot_no, step_at)
), v1 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no) WHERE s.snapshot_no = 1
), cur1 AS (
    SELECT * FROM v1
), v2 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no)
    LEFT JOIN cur1 c ON c.customer_id = s.customer_id
    WHERE s.snapshot_no = 2 AND (c.customer_id IS NULL OR s.email IS DISTINCT FROM c.email
          OR s.segment IS DISTINCT FROM c.segment OR s.country IS DISTINCT FROM c.country)
), cur2 AS (
    SELECT * FROM v2 UNION ALL SELECT * FROM cur1 WHERE customer_id NOT IN (SELECT customer_id FROM v2)
), v3 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no)
    LEFT JOIN cur2 c ON c.customer_id = s.customer_id
    WHERE s.snapshot_no = 3 AND (c.customer_id IS NULL OR s.email IS DISTINCT FROM c.email
          OR s.segment IS DISTINCT FROM c.segment OR s.country IS DISTINCT FROM c.country)
), versions AS (
    SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3
), bounded AS (
    SELECT *, lead(step_at) OVER (PARTITION BY customer_id ORDER BY step_at) AS next_at FROM versions
)
SELECT md5(customer_id || '-' || strftime(step_at, '%Y-%m-%d %H:%M:%S.%f')) AS customer_key,
       customer_id, first_name, last_name, email, phone, segment, country, city,
       step_at AS effective_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       CASE WHEN next_at IS NULL THEN 1 ELSE 0 END AS is_current
FROM bounded
