SELECT * FROM silver_vehicles
