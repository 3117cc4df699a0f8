second_load AS (SELECT min(load_date) AS d FROM vehicle_files
                WHERE load_date > (SELECT min(load_date) FROM vehicle_files))
SELECT r.* EXCLUDE (file_id, load_date) FROM vehicle_rows r JOIN vehicle_first f
  ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load
WHERE r.load_date <= coalesce((SELECT d FROM second_load), (SELECT min(load_date) FROM vehicle_files))
