SELECT p.year, p.fuelType, count(*) AS vehicles, count(*) / any_value(y.n) AS share
FROM (SELECT DISTINCT year, fuelType, id FROM silver_vehicles
      WHERE year IS NOT NULL AND fuelType IS NOT NULL AND id IS NOT NULL) p
JOIN (SELECT year, count(DISTINCT id) AS n FROM silver_vehicles
      WHERE year IS NOT NULL AND fuelType IS NOT NULL AND id IS NOT NULL GROUP BY year) y
  ON p.year = y.year
GROUP BY p.year, p.fuelType
