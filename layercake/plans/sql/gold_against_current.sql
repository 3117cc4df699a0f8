versions AS (
  SELECT x.*, f.arrived_at,
         coalesce(try_strptime(regexp_replace(x.modifiedOn, '^\S+ (\S+ \S+) \S+ \S+ (\S+)$', '\1 \2'), '%b %d %Y'), TIMESTAMP '0001-01-01') AS d
  FROM vehicle_extracts x JOIN extract_files f ON x.file_id = f.file_id AND f.dataset = 'vehicles'
  WHERE x.id IS NOT NULL),
newest AS (
  SELECT DISTINCT * EXCLUDE (file_id, arrived_at, d) FROM (
    SELECT * FROM versions QUALIFY rank() OVER (PARTITION BY id ORDER BY d DESC, arrived_at DESC, file_id DESC) = 1)
  UNION ALL BY NAME SELECT * FROM silver_vehicles WHERE id IS NULL),
published AS (SELECT make, year, avg(co2) AS co2, avg(barrels08) AS barrels08 FROM silver_vehicles
              WHERE make IS NOT NULL AND year IS NOT NULL GROUP BY make, year),
now AS (SELECT make, year, avg(co2) AS co2, avg(barrels08) AS barrels08 FROM newest
        WHERE make IS NOT NULL AND year IS NOT NULL GROUP BY make, year)
SELECT make, year, p.co2, n.co2 AS current_co2, p.barrels08, n.barrels08 AS current_barrels08
FROM published p FULL JOIN now n USING (make, year)
