SELECT id, count(*) AS rows FROM silver_emissions
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM silver_vehicles WHERE id IS NOT NULL)
GROUP BY id
