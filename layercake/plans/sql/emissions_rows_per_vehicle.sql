SELECT n, count(*) AS vehicles FROM (
  SELECT id, count(*) AS n FROM silver_emissions WHERE id IS NOT NULL GROUP BY id) c
GROUP BY n
