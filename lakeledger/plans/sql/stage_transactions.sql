SELECT transaction_id, customer_id, account_id, timezone('UTC', transaction_date) AS transaction_date, transaction_type,
       amount, currency_code, exchange_rate, channel, status FROM (
    SELECT * REPLACE (upper(trim(currency_code)) AS currency_code),
           row_number() OVER (PARTITION BY transaction_id
               ORDER BY transaction_date DESC NULLS LAST,
                        CASE status WHEN 'REVERSED' THEN 0 WHEN 'POSTED' THEN 1 WHEN 'PENDING' THEN 2 ELSE 3 END,
                        customer_id NULLS LAST, account_id NULLS LAST, transaction_type NULLS LAST, amount NULLS LAST,
                        currency_code NULLS LAST, exchange_rate NULLS LAST, channel NULLS LAST, status NULLS LAST) AS rn
    FROM fin_transactions
) WHERE rn = 1
