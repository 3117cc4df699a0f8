delivered AS (
  SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS load_date FROM extract_files
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY arrived_at, file_id) > 1)
