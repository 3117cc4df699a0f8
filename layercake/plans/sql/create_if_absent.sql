SELECT r.* EXCLUDE (file_id, load_date) FROM vehicle_rows r
WHERE r.load_date = (SELECT min(load_date) FROM vehicle_files)
