WITH bins AS (
    SELECT unnest(range(75)) AS bin
), sums AS (
    SELECT floor(epoch_us(ingestion_time - TIMESTAMPTZ '2024-06-16 00:00:00+00') / 900000000)::INTEGER AS bin,
           sum(amount) AS revenue
    FROM pos_events
    WHERE ingestion_time >= TIMESTAMPTZ '2024-06-16 00:00:00+00' AND ingestion_time < TIMESTAMPTZ '2024-06-16 18:30:30+00'
    GROUP BY 1
)
SELECT TIMESTAMP '2024-06-16 00:00:00' + b.bin * INTERVAL 15 MINUTE AS bin_start,
       sum(coalesce(s.revenue, 0)) OVER (ORDER BY b.bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS cumulative_revenue
FROM bins b LEFT JOIN sums s ON s.bin = b.bin
ORDER BY b.bin
