SELECT id, count(*) AS versions FROM silver_vehicles WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
