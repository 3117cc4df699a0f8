SELECT make, year, count(*) AS rows, avg(CASE WHEN co2 <> -1 THEN co2 END) AS mean_co2
FROM silver_vehicles WHERE make IS NOT NULL AND year IS NOT NULL
GROUP BY ROLLUP (make, year)
