SELECT id, make, year, co2, barrels08 FROM silver_vehicles
WHERE make IS NOT NULL AND year IS NOT NULL
