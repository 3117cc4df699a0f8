SELECT f.file_id, f.dataset, f.declared_rows, coalesce(r.n, 0) AS actual_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(r.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM extract_files f
LEFT JOIN (SELECT file_id, sum(n) AS n FROM (
             SELECT file_id, count(*) AS n FROM vehicle_extracts GROUP BY file_id
             UNION ALL SELECT file_id, count(*) FROM emission_extracts GROUP BY file_id) u
           GROUP BY file_id) r ON r.file_id = f.file_id
