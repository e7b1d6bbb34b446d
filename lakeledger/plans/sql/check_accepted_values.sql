SELECT 'account_snapshots' AS table_name, 'account_type' AS column_name, account_type AS value, count(*)::BIGINT AS occurrences FROM account_snapshots
WHERE account_type IS NOT NULL AND account_type NOT IN ('CHECKING', 'SAVINGS', 'CREDIT', 'LOAN') GROUP BY account_type
UNION ALL
SELECT 'pos_events' AS table_name, 'currency' AS column_name, currency AS value, count(*)::BIGINT AS occurrences FROM pos_events
WHERE currency IS NOT NULL AND currency NOT IN ('GBP', 'EUR', 'USD') GROUP BY currency
UNION ALL
SELECT 'pos_events' AS table_name, 'payment_method' AS column_name, payment_method AS value, count(*)::BIGINT AS occurrences FROM pos_events
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'digital_wallet') GROUP BY payment_method
UNION ALL
SELECT 'fin_transactions' AS table_name, 'currency_code' AS column_name, currency_code AS value, count(*)::BIGINT AS occurrences FROM fin_transactions
WHERE currency_code IS NOT NULL AND currency_code NOT IN ('USD', 'GBP', 'EUR') GROUP BY currency_code
UNION ALL
SELECT 'access_grants' AS table_name, 'role' AS column_name, role AS value, count(*)::BIGINT AS occurrences FROM access_grants
WHERE role IS NOT NULL AND role NOT IN ('RegionalManager', 'StoreManager', 'Executive') GROUP BY role
