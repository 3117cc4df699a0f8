SELECT * FROM bronze_vehicles
