WITH expanded AS (
    SELECT date_trunc('minute', timezone('UTC', ingestion_time)) - k * INTERVAL 1 MINUTE AS window_start,
           store_id, region, amount
    FROM pos_events, (SELECT unnest(range(60)) AS k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, store_id, region,
       sum(amount)::DECIMAL(38, 2) AS revenue, count(*)::BIGINT AS txn_count
FROM expanded GROUP BY window_start, store_id, region
