WITH parsed AS (
    SELECT feed_offset, timezone('UTC', ingestion_time) AS ingestion_time,
           CASE WHEN (json_type(body, '$.event_id') IS NOT NULL AND json_type(body, '$.event_id') <> 'NULL') AND json_type(body, '$.event_id') = 'VARCHAR' THEN json_extract_string(body, '$.event_id') END AS event_id,
           CASE WHEN (json_type(body, '$.transaction_id') IS NOT NULL AND json_type(body, '$.transaction_id') <> 'NULL') AND json_type(body, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(body, '$.transaction_id') END AS transaction_id,
           CASE WHEN (json_type(body, '$.store_id') IS NOT NULL AND json_type(body, '$.store_id') <> 'NULL') AND json_type(body, '$.store_id') = 'VARCHAR' THEN json_extract_string(body, '$.store_id') END AS store_id,
           CASE WHEN (json_type(body, '$.region') IS NOT NULL AND json_type(body, '$.region') <> 'NULL') AND json_type(body, '$.region') = 'VARCHAR' THEN json_extract_string(body, '$.region') END AS region,
           CASE WHEN (json_type(body, '$.product_id') IS NOT NULL AND json_type(body, '$.product_id') <> 'NULL') AND json_type(body, '$.product_id') = 'VARCHAR' THEN json_extract_string(body, '$.product_id') END AS product_id,
           CASE WHEN (json_type(body, '$.product_name') IS NOT NULL AND json_type(body, '$.product_name') <> 'NULL') AND json_type(body, '$.product_name') = 'VARCHAR' THEN json_extract_string(body, '$.product_name') END AS product_name,
           CASE WHEN (json_type(body, '$.quantity') IS NOT NULL AND json_type(body, '$.quantity') <> 'NULL') AND (json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) IS NOT NULL) THEN TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) END AS quantity,
           CASE WHEN (json_type(body, '$.unit_price') IS NOT NULL AND json_type(body, '$.unit_price') <> 'NULL') AND (json_type(body, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(18, 2)) IS NOT NULL) THEN TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(18, 2)) END AS unit_price,
           CASE WHEN (json_type(body, '$.amount') IS NOT NULL AND json_type(body, '$.amount') <> 'NULL') AND (json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.amount') AS DECIMAL(18, 2)) IS NOT NULL) THEN TRY_CAST(json_extract_string(body, '$.amount') AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN (json_type(body, '$.currency') IS NOT NULL AND json_type(body, '$.currency') <> 'NULL') AND json_type(body, '$.currency') = 'VARCHAR' THEN json_extract_string(body, '$.currency') END AS currency,
           CASE WHEN (json_type(body, '$.payment_method') IS NOT NULL AND json_type(body, '$.payment_method') <> 'NULL') AND json_type(body, '$.payment_method') = 'VARCHAR' THEN json_extract_string(body, '$.payment_method') END AS payment_method,
           CASE WHEN (json_type(body, '$.cashier_id') IS NOT NULL AND json_type(body, '$.cashier_id') <> 'NULL') AND json_type(body, '$.cashier_id') = 'VARCHAR' THEN json_extract_string(body, '$.cashier_id') END AS cashier_id,
           CASE WHEN (json_type(body, '$.event_timestamp') IS NOT NULL AND json_type(body, '$.event_timestamp') <> 'NULL') AND (json_type(body, '$.event_timestamp') = 'VARCHAR' AND CASE WHEN regexp_full_match(json_extract_string(body, '$.event_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)') THEN timezone('UTC', TRY_CAST(json_extract_string(body, '$.event_timestamp') AS TIMESTAMPTZ)) END IS NOT NULL) THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.event_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)') THEN timezone('UTC', TRY_CAST(json_extract_string(body, '$.event_timestamp') AS TIMESTAMPTZ)) END END AS event_timestamp,
           json_valid(body) AND json_type(body) = 'OBJECT' AND NOT ((json_type(body, '$.event_id') IS NOT NULL AND json_type(body, '$.event_id') <> 'NULL') AND NOT (json_type(body, '$.event_id') = 'VARCHAR'))
               AND (json_type(body, '$.event_id') IS NOT NULL AND json_type(body, '$.event_id') <> 'NULL')
               AND NOT ((json_type(body, '$.transaction_id') IS NOT NULL AND json_type(body, '$.transaction_id') <> 'NULL') AND NOT (json_type(body, '$.transaction_id') = 'VARCHAR'))
               AND (json_type(body, '$.transaction_id') IS NOT NULL AND json_type(body, '$.transaction_id') <> 'NULL')
               AND NOT ((json_type(body, '$.store_id') IS NOT NULL AND json_type(body, '$.store_id') <> 'NULL') AND NOT (json_type(body, '$.store_id') = 'VARCHAR'))
               AND (json_type(body, '$.store_id') IS NOT NULL AND json_type(body, '$.store_id') <> 'NULL')
               AND NOT ((json_type(body, '$.region') IS NOT NULL AND json_type(body, '$.region') <> 'NULL') AND NOT (json_type(body, '$.region') = 'VARCHAR'))
               AND (json_type(body, '$.region') IS NOT NULL AND json_type(body, '$.region') <> 'NULL')
               AND NOT ((json_type(body, '$.product_id') IS NOT NULL AND json_type(body, '$.product_id') <> 'NULL') AND NOT (json_type(body, '$.product_id') = 'VARCHAR'))
               AND (json_type(body, '$.product_id') IS NOT NULL AND json_type(body, '$.product_id') <> 'NULL')
               AND NOT ((json_type(body, '$.product_name') IS NOT NULL AND json_type(body, '$.product_name') <> 'NULL') AND NOT (json_type(body, '$.product_name') = 'VARCHAR'))
               AND NOT ((json_type(body, '$.quantity') IS NOT NULL AND json_type(body, '$.quantity') <> 'NULL') AND NOT ((json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) IS NOT NULL)))
               AND (json_type(body, '$.quantity') IS NOT NULL AND json_type(body, '$.quantity') <> 'NULL')
               AND NOT ((json_type(body, '$.unit_price') IS NOT NULL AND json_type(body, '$.unit_price') <> 'NULL') AND NOT ((json_type(body, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(18, 2)) IS NOT NULL)))
               AND (json_type(body, '$.unit_price') IS NOT NULL AND json_type(body, '$.unit_price') <> 'NULL')
               AND NOT ((json_type(body, '$.amount') IS NOT NULL AND json_type(body, '$.amount') <> 'NULL') AND NOT ((json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(body, '$.amount') AS DECIMAL(18, 2)) IS NOT NULL)))
               AND (json_type(body, '$.amount') IS NOT NULL AND json_type(body, '$.amount') <> 'NULL')
               AND NOT ((json_type(body, '$.currency') IS NOT NULL AND json_type(body, '$.currency') <> 'NULL') AND NOT (json_type(body, '$.currency') = 'VARCHAR'))
               AND (json_type(body, '$.currency') IS NOT NULL AND json_type(body, '$.currency') <> 'NULL')
               AND NOT ((json_type(body, '$.payment_method') IS NOT NULL AND json_type(body, '$.payment_method') <> 'NULL') AND NOT (json_type(body, '$.payment_method') = 'VARCHAR'))
               AND NOT ((json_type(body, '$.cashier_id') IS NOT NULL AND json_type(body, '$.cashier_id') <> 'NULL') AND NOT (json_type(body, '$.cashier_id') = 'VARCHAR'))
               AND NOT ((json_type(body, '$.event_timestamp') IS NOT NULL AND json_type(body, '$.event_timestamp') <> 'NULL') AND NOT ((json_type(body, '$.event_timestamp') = 'VARCHAR' AND CASE WHEN regexp_full_match(json_extract_string(body, '$.event_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)') THEN timezone('UTC', TRY_CAST(json_extract_string(body, '$.event_timestamp') AS TIMESTAMPTZ)) END IS NOT NULL)))
               AND (json_type(body, '$.event_timestamp') IS NOT NULL AND json_type(body, '$.event_timestamp') <> 'NULL') AS is_valid
    FROM event_feed WHERE json_valid(body)
)
SELECT * EXCLUDE (is_valid, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY feed_offset) AS rn FROM parsed WHERE is_valid
) WHERE rn = 1
