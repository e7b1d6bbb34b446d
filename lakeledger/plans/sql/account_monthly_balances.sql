WITH once AS (
    SELECT *, year(timezone('UTC', transaction_date)) * 12 + month(timezone('UTC', transaction_date)) - 1 AS m
    FROM fin_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC NULLS LAST,
        CASE WHEN status = 'REVERSED' THEN 0 WHEN status = 'POSTED' THEN 1 WHEN status = 'PENDING' THEN 2
             WHEN status IS NOT NULL THEN 3 ELSE 4 END,
        account_id NULLS LAST, transaction_type NULLS LAST, amount NULLS LAST, exchange_rate NULLS LAST) = 1
), used AS (
    SELECT account_id, m, transaction_type, coalesce(amount * exchange_rate, 0) AS usd
    FROM once WHERE status = 'POSTED' AND account_id IS NOT NULL
), grid AS (
    SELECT account_id, unnest(range(min(m), (SELECT max(m) + 1 FROM used))) AS m FROM used GROUP BY account_id
), flows AS (
    SELECT account_id, m, count(*) AS n,
           coalesce(sum(usd) FILTER (transaction_type IN ('CREDIT', 'REFUND')), 0) AS inflow,
           coalesce(sum(usd) FILTER (transaction_type IN ('DEBIT', 'FEE')), 0) AS outflow
    FROM used GROUP BY account_id, m
)
SELECT account_id, strftime(make_date(m // 12, m % 12 + 1, 1), '%Y-%m') AS year_month, coalesce(n, 0) AS transactions,
       coalesce(inflow, 0) AS inflow_usd, coalesce(outflow, 0) AS outflow_usd,
       sum(coalesce(inflow, 0) - coalesce(outflow, 0)) OVER (PARTITION BY account_id ORDER BY m) AS balance_usd
FROM grid LEFT JOIN flows USING (account_id, m)
