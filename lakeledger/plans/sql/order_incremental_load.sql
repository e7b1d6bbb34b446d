WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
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
        CASE WHEN NOT coalesce(regexp_full_match(trim(quantity), '[0-9]*[1-9][0-9]*'), false) THEN 'bad_quantity' END,
        CASE WHEN NOT coalesce(p_price_any > 0, false) THEN 'bad_price' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM parsed
), candidates AS (
    SELECT order_id, customer_id, p_date AS order_date, product_id, p_qty AS quantity, p_price AS unit_price, landed_file
    FROM tagged WHERE len(failed_rules) = 0 AND p_date > TIMESTAMP '2000-01-01 00:00:00'
), winners AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY order_date, landed_file, quantity, unit_price, customer_id NULLS LAST, product_id NULLS LAST) AS rn
    FROM candidates
), loaded AS (
    SELECT order_id, customer_id, order_date, product_id, quantity, unit_price,
           (quantity * unit_price)::DECIMAL(12, 2) AS total_amount, strftime(order_date, '%Y-%m') AS year_month,
           TIMESTAMP '2025-01-01 00:00:00' AS etl_loaded_at
    FROM winners WHERE rn = 1
)
SELECT * FROM loaded
