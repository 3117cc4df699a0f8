SELECT make, year, avg(co2) AS co2, avg(barrels08) AS barrels08
FROM silver_vehicles WHERE make IS NOT NULL AND year IS NOT NULL
GROUP BY make, year
