WITH w AS (
    SELECT store_id, amount,
           floor(epoch_us(ingestion_time - (TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 30 MINUTE)) / 60000000)::INTEGER AS bin
    FROM pos_events
    WHERE ingestion_time > TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 30 MINUTE
      AND ingestion_time < TIMESTAMPTZ '2024-06-16 18:30:30+00' AND store_id IS NOT NULL
), sums AS (
    SELECT store_id, bin, sum(amount) AS revenue FROM w GROUP BY 1, 2
), series AS (
    SELECT s.store_id, b.bin,
           TIMESTAMP '2024-06-16 18:00:30' + b.bin * INTERVAL 1 MINUTE AS bin_start,
           coalesce(sums.revenue, 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT store_id FROM w) s CROSS JOIN (SELECT unnest(range(30)) AS bin) b
    LEFT JOIN sums ON sums.store_id = s.store_id AND sums.bin = b.bin
), resid AS (
    SELECT *, revenue::DOUBLE - avg(revenue::DOUBLE) OVER (PARTITION BY store_id) AS r FROM series
), fences AS (
    SELECT store_id, quantile_cont(r, 0.1) AS lo, quantile_cont(r, 0.9) AS hi FROM resid GROUP BY store_id
), flagged AS (
    SELECT resid.store_id, bin_start, revenue,
           CASE WHEN r > hi + 1.5 * (hi - lo) THEN 1 WHEN r < lo - 1.5 * (hi - lo) THEN -1 ELSE 0 END AS anomaly
    FROM resid JOIN fences USING (store_id)
)
SELECT store_id, bin_start, revenue, anomaly::INTEGER AS anomaly FROM flagged WHERE anomaly <> 0
