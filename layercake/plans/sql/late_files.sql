SELECT file_id, dataset, extract_date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - extract_date AS BIGINT) AS days_late
FROM extract_files WHERE CAST(timezone('UTC', arrived_at) AS DATE) > extract_date
