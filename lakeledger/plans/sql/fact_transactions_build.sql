WITH c_stage AS (
    SELECT snapshot_no, customer_id, first_name, last_name, email, phone, segment, country, city FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_no, customer_id
            ORDER BY extracted_at DESC, phone ASC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
                     email NULLS LAST, segment NULLS LAST, country NULLS LAST, city NULLS LAST) AS rn
        FROM customer_snapshots
    ) WHERE rn = 1
), c_steps AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2024-01-01 00:00:00'), (2, TIMESTAMP '2024-04-01 00:00:00'),
                          (3, TIMESTAMP '2024-07-01 00:00:00')) AS t(snapshot_no, step_at)
), c_v1 AS (
    SELECT s.*, st.step_at FROM c_stage s JOIN c_steps st USING (snapshot_no) WHERE s.snapshot_no = 1
), c_cur1 AS (
    SELECT * FROM c_v1
), c_v2 AS (
    SELECT s.*, st.step_at FROM c_stage s JOIN c_steps st USING (snapshot_no)
    LEFT JOIN c_cur1 c ON c.customer_id = s.customer_id
    WHERE s.snapshot_no = 2 AND (c.customer_id IS NULL OR s.email IS DISTINCT FROM c.email
          OR s.segment IS DISTINCT FROM c.segment OR s.country IS DISTINCT FROM c.country)
), c_cur2 AS (
    SELECT * FROM c_v2 UNION ALL SELECT * FROM c_cur1 WHERE customer_id NOT IN (SELECT customer_id FROM c_v2)
), c_v3 AS (
    SELECT s.*, st.step_at FROM c_stage s JOIN c_steps st USING (snapshot_no)
    LEFT JOIN c_cur2 c ON c.customer_id = s.customer_id
    WHERE s.snapshot_no = 3 AND (c.customer_id IS NULL OR s.email IS DISTINCT FROM c.email
          OR s.segment IS DISTINCT FROM c.segment OR s.country IS DISTINCT FROM c.country)
), c_versions AS (
    SELECT * FROM c_v1 UNION ALL SELECT * FROM c_v2 UNION ALL SELECT * FROM c_v3
), c_bounded AS (
    SELECT *, lead(step_at) OVER (PARTITION BY customer_id ORDER BY step_at) AS next_at FROM c_versions
),
dim_customer AS (
SELECT md5(customer_id || '-' || strftime(step_at, '%Y-%m-%d %H:%M:%S.%f')) AS customer_key,
       customer_id, first_name, last_name, email, phone, segment, country, city,
       step_at AS effective_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       CASE WHEN next_at IS NULL THEN 1 ELSE 0 END AS is_current
FROM c_bounded
),
a_stage AS (
    SELECT snapshot_no, account_id, customer_id, account_type, opened_on FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_no, account_id
            ORDER BY customer_id NULLS LAST, account_type NULLS LAST, opened_on NULLS LAST) AS rn
        FROM account_snapshots
    ) WHERE rn = 1
), a_steps AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2024-01-01 00:00:00'), (2, TIMESTAMP '2024-04-01 00:00:00'),
                          (3, TIMESTAMP '2024-07-01 00:00:00')) AS t(snapshot_no, step_at)
), a_v1 AS (
    SELECT s.*, st.step_at FROM a_stage s JOIN a_steps st USING (snapshot_no) WHERE s.snapshot_no = 1
), a_v2 AS (
    SELECT s.*, st.step_at FROM a_stage s JOIN a_steps st USING (snapshot_no)
    LEFT JOIN a_v1 c ON c.account_id = s.account_id
    WHERE s.snapshot_no = 2 AND (c.account_id IS NULL OR s.account_type IS DISTINCT FROM c.account_type
          OR s.customer_id IS DISTINCT FROM c.customer_id)
), a_cur2 AS (
    SELECT * FROM a_v2 UNION ALL SELECT * FROM a_v1 WHERE account_id NOT IN (SELECT account_id FROM a_v2)
), a_v3 AS (
    SELECT s.*, st.step_at FROM a_stage s JOIN a_steps st USING (snapshot_no)
    LEFT JOIN a_cur2 c ON c.account_id = s.account_id
    WHERE s.snapshot_no = 3 AND (c.account_id IS NULL OR s.account_type IS DISTINCT FROM c.account_type
          OR s.customer_id IS DISTINCT FROM c.customer_id)
), a_versions AS (
    SELECT * FROM a_v1 UNION ALL SELECT * FROM a_v2 UNION ALL SELECT * FROM a_v3
), a_bounded AS (
    SELECT *, lead(step_at) OVER (PARTITION BY account_id ORDER BY step_at) AS next_at FROM a_versions
),
dim_account AS (
SELECT md5(account_id || '-' || strftime(step_at, '%Y-%m-%d %H:%M:%S.%f')) AS account_key,
       account_id, customer_id, account_type, opened_on,
       step_at AS effective_from, coalesce(next_at, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       CASE WHEN next_at IS NULL THEN 1 ELSE 0 END AS is_current
FROM a_bounded
),
staged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(trim(currency_code)) AS currency_code),
               row_number() OVER (PARTITION BY transaction_id
                   ORDER BY transaction_date DESC NULLS LAST,
                            CASE status WHEN 'REVERSED' THEN 0 WHEN 'POSTED' THEN 1 WHEN 'PENDING' THEN 2 ELSE 3 END,
                            customer_id NULLS LAST, account_id NULLS LAST, transaction_type NULLS LAST, amount NULLS LAST,
                            currency_code NULLS LAST, exchange_rate NULLS LAST, channel NULLS LAST, status NULLS LAST) AS rn
        FROM fin_transactions
    ) WHERE rn = 1
),
fact AS (
    SELECT md5(s.transaction_id) AS transaction_key, s.transaction_id, c.customer_key, a.account_key,
           (year(timezone('UTC', s.transaction_date)) * 10000 + month(timezone('UTC', s.transaction_date)) * 100
            + day(timezone('UTC', s.transaction_date)))::INTEGER AS transaction_date_key,
           timezone('UTC', s.transaction_date) AS transaction_date, s.transaction_type, s.amount, s.currency_code,
           (s.amount::DECIMAL(20, 2) * s.exchange_rate)::DECIMAL(37, 8) AS amount_usd, s.channel, s.status,
           TIMESTAMP '2025-01-01 00:00:00' AS etl_loaded_at
    FROM staged s
    LEFT JOIN (SELECT customer_id, customer_key FROM dim_customer WHERE is_current = 1) c ON c.customer_id = s.customer_id
    LEFT JOIN (SELECT account_id, account_key FROM dim_account WHERE is_current = 1) a ON a.account_id = s.account_id
)
SELECT * FROM fact
