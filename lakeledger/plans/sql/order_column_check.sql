SELECT r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'raw_orders' AND lower(trim(c.column_name)) = r.column_name) AS present
FROM (VALUES ('order_id'), ('customer_id'), ('order_date'), ('product_id'), ('quantity'), ('unit_price')) AS r(column_name)
