SELECT year, make, mean_co2, rank FROM (
  SELECT year, make, mean_co2, CAST(rank() OVER (PARTITION BY year ORDER BY mean_co2) AS INTEGER) AS rank
  FROM (SELECT year, make, avg(co2) AS mean_co2 FROM silver_vehicles
        WHERE co2 IS NOT NULL AND co2 <> -1 AND make IS NOT NULL AND year IS NOT NULL
        GROUP BY year, make) m) r
WHERE rank <= 5
