SELECT r.load_date, r.* EXCLUDE (load_date)
FROM emission_rows r JOIN emission_first f
  ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load
WHERE r.load_date > (SELECT min(load_date) FROM emission_files)
