WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time,
            transaction_id NULLS LAST, store_id NULLS LAST, region NULLS LAST, product_id NULLS LAST,
            product_name NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, amount NULLS LAST, currency NULLS LAST,
            payment_method NULLS LAST, cashier_id NULLS LAST, event_timestamp NULLS LAST) AS rn
        FROM pos_events
    ) WHERE rn = 1
), rt AS (
    SELECT store_id, CAST(timezone('UTC', ingestion_time) AS DATE) AS event_date, count(*) AS n, sum(amount) AS amt
    FROM pos_events GROUP BY 1, 2
), hi AS (
    SELECT store_id, CAST(timezone('UTC', ingestion_time) AS DATE) AS event_date, count(*) AS n, sum(amount) AS amt
    FROM dedup GROUP BY 1, 2
), j AS (
    SELECT coalesce(rt.store_id, hi.store_id) AS store_id, coalesce(rt.event_date, hi.event_date) AS event_date,
           coalesce(rt.n, 0) AS rn, coalesce(hi.n, 0) AS hn, coalesce(rt.amt, 0) AS ra, coalesce(hi.amt, 0) AS ha
    FROM rt FULL OUTER JOIN hi ON rt.store_id IS NOT DISTINCT FROM hi.store_id AND rt.event_date = hi.event_date
)
SELECT store_id, event_date, rn::BIGINT AS realtime_events, hn::BIGINT AS history_events,
       ra::DECIMAL(38, 2) AS realtime_amount, ha::DECIMAL(38, 2) AS history_amount,
       (rn - hn)::BIGINT AS count_delta, (ra - ha)::DECIMAL(38, 2) AS amount_delta,
       CASE WHEN rn = hn AND ra = ha THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM j
