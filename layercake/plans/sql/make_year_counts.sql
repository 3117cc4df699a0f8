SELECT make, year, count(DISTINCT id) AS vehicles, count(*) AS rows
FROM silver_vehicles WHERE make IS NOT NULL AND year IS NOT NULL GROUP BY make, year
