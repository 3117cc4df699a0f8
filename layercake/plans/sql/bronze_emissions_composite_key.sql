SELECT r.* EXCLUDE (file_id, load_date) FROM emission_rows r
JOIN (SELECT id, efid, salesArea, min(load_date) AS first_load FROM emission_rows GROUP BY id, efid, salesArea) f
  ON r.id IS NOT DISTINCT FROM f.id AND r.efid IS NOT DISTINCT FROM f.efid
 AND r.salesArea IS NOT DISTINCT FROM f.salesArea AND r.load_date = f.first_load
