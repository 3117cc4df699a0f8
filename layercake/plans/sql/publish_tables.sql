SELECT 'gold_vehicles_agg' AS table_name, count(*) AS rows FROM (
  SELECT DISTINCT make, year FROM silver_vehicles WHERE make IS NOT NULL AND year IS NOT NULL) a
UNION ALL
SELECT 'gold_emissions_agg', count(DISTINCT id) FROM silver_emissions
UNION ALL
SELECT 'gold_vehicles_emissions', count(*) FROM (
  SELECT DISTINCT make, year FROM silver_vehicles WHERE make IS NOT NULL AND year IS NOT NULL) b
