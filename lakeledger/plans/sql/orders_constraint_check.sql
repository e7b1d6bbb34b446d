WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS p_date,
           CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS p_qty,
           CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(unit_price) AS DECIMAL(38, 2)) END AS p_price_any,
           CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]{1,8}(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(unit_price) AS DECIMAL(10, 2)) END AS p_price
    FROM raw_orders
), tagged AS (
    SELECT *, list_filter([
        CASE WHEN order_id IS NULL OR trim(order_id) = '' OR customer_id IS NULL OR trim(customer_id) = ''
                  OR product_id IS NULL OR trim(product_id) = '' THEN 'missing_id' END,
        CASE WHEN coalesce(length(order_id) > 50, false) OR coalesce(length(customer_id) > 50, false)
                  OR coalesce(length(product_id) > 50, false) THEN 'long_id' END,
        CASE WHEN p_date IS NULL THEN 'bad_date' END,
        CASE WHEN NOT coalesce(p_qty > 0, false) THEN 'bad_quantity' END,
        CASE WHEN NOT coalesce(p_price_any > 0, false) THEN 'bad_price' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM parsed
), counts AS (
    SELECT 'unique' AS rule, 'order_id' AS column_name,
           (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                                  GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM tagged
    UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM tagged
    UNION ALL SELECT 'not_null', 'order_date', count(*) FILTER (WHERE p_date IS NULL) FROM tagged
    UNION ALL SELECT 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM tagged
    UNION ALL SELECT 'not_null', 'quantity', count(*) FILTER (WHERE p_qty IS NULL) FROM tagged
    UNION ALL SELECT 'not_null', 'unit_price', count(*) FILTER (WHERE p_price IS NULL) FROM tagged
    UNION ALL SELECT 'max_length_50', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM tagged
    UNION ALL SELECT 'max_length_50', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50) FROM tagged
    UNION ALL SELECT 'max_length_50', 'product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM tagged
    UNION ALL SELECT 'decimal_10_2', 'unit_price', count(*) FILTER (
        WHERE regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]+)?')
          AND NOT regexp_full_match(trim(unit_price), '-?[0-9]{1,8}(\.[0-9]{1,2})?')) FROM tagged
)
SELECT rule, column_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
