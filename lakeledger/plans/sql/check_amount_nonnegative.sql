SELECT transaction_id, customer_id, account_id, timezone('UTC', transaction_date) AS transaction_date, transaction_type,
       amount, currency_code, exchange_rate, channel, status
FROM fin_transactions WHERE amount < 0
