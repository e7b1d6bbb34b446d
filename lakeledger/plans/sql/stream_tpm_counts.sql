SELECT date_trunc('minute', timezone('UTC', ingestion_time)) AS window_start,
       date_trunc('minute', timezone('UTC', ingestion_time)) + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS tpm
FROM pos_events GROUP BY 1, 2
