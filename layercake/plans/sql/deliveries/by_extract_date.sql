delivered AS (SELECT *, extract_date AS load_date FROM extract_files)
