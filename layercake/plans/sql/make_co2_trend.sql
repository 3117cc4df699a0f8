SELECT make, year, mean_co2,
       lag(year) OVER (PARTITION BY make ORDER BY year) AS prev_year,
       lag(mean_co2) OVER (PARTITION BY make ORDER BY year) AS prev_mean_co2,
       mean_co2 - lag(mean_co2) OVER (PARTITION BY make ORDER BY year) AS change
FROM (SELECT make, year, avg(co2) AS mean_co2 FROM silver_vehicles
      WHERE co2 IS NOT NULL AND co2 <> -1 AND make IS NOT NULL AND year IS NOT NULL
      GROUP BY make, year) m
