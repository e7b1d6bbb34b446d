SELECT date_trunc('minute', timezone('UTC', ingestion_time)) AS minute_start, count(*)::BIGINT AS tpm
FROM pos_events
WHERE ingestion_time > TIMESTAMPTZ '2024-06-16 18:30:30+00' - INTERVAL 15 MINUTE AND ingestion_time <= TIMESTAMPTZ '2024-06-16 18:30:30+00'
GROUP BY 1 ORDER BY 1
