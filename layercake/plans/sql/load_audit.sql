SELECT f.load_date, f.dataset, count(*) AS files, coalesce(sum(r.n), 0) AS rows_read,
       coalesce(any_value(a.n), 0) AS rows_appended,
       coalesce(sum(r.n), 0) - coalesce(any_value(a.n), 0) AS rows_rejected
FROM (SELECT file_id, dataset, CAST(timezone('UTC', arrived_at) AS DATE) AS load_date FROM extract_files) f
LEFT JOIN (SELECT file_id, count(*) AS n FROM vehicle_extracts GROUP BY file_id
           UNION ALL SELECT file_id, count(*) FROM emission_extracts GROUP BY file_id) r
  ON r.file_id = f.file_id
LEFT JOIN (SELECT load_date, 'vehicles' AS dataset, count(*) AS n FROM vehicle_rows r JOIN vehicle_first f
             ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load GROUP BY load_date
           UNION ALL
           SELECT load_date, 'emissions', count(*) FROM emission_rows r JOIN emission_first f
             ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load GROUP BY load_date) a
  ON a.load_date = f.load_date AND a.dataset = f.dataset
WHERE f.dataset IN ('vehicles', 'emissions')
GROUP BY f.load_date, f.dataset
