SELECT id FROM bronze_vehicles
