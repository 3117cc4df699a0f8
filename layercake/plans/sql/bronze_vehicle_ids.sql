SELECT id, first_load FROM vehicle_first
