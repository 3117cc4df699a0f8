delivered AS (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS load_date FROM extract_files)
