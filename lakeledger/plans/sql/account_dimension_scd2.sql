WITH stage AS (
    SELECT snapshot_no, account_id, customer_id, account_type, opened_on FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_no, account_id
            ORDER BY customer_id NULLS LAST, account_type NULLS LAST, opened_on NULLS LAST) AS rn
        FROM account_snapshots
    ) WHERE rn = 1
), steps AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2024-01-01 00:00:00'), (2, TIMESTAMP '2024-04-01 00:00:00'),
                          (3, TIMESTAMP '2024-07-01 00:00:00')) AS t(snapshot_no, step_at)
), v1 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no) WHERE s.snapshot_no = 1
), v2 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no)
    LEFT JOIN v1 c ON c.account_id = s.account_id
    WHERE s.snapshot_no = 2 AND (c.account_id IS NULL OR s.account_type IS DISTINCT FROM c.account_type
          OR s.customer_id IS DISTINCT FROM c.customer_id)
), cur2 AS (
    SELECT * FROM v2 UNION ALL SELECT * FROM v1 WHERE account_id NOT IN (SELECT account_id FROM v2)
), v3 AS (
    SELECT s.*, st.step_at FROM stage s JOIN steps st USING (snapshot_no)
    LEFT JOIN cur2 c ON c.account_id = s.account_id
    WHERE s.snapshot_no = 3 AND (c.account_id IS NULL OR s.account_type IS DISTINCT FROM c.account_type
          OR s.customer_id IS DISTINCT FROM c.customer_id)
), versions AS (
    SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3
), bounded AS (
    SELECT *, lead(step_at) OVER (PARTITION BY account_id ORDER BY step_at) AS next_at FROM versions
)
SELECT md5(account_id || '-' || strftime(step_at, '%Y-%m-%d %H:%M:%S.%f')) AS account_key,
       account_id, customer_id, account_type, opened_on,
       step_at AS effective_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       CASE WHEN next_at IS NULL THEN 1 ELSE 0 END AS is_current
FROM bounded
