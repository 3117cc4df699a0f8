SELECT VClass, year, count(*) AS rows, avg(co2) AS mean_co2, min(co2) AS min_co2, max(co2) AS max_co2
FROM silver_vehicles
WHERE co2 IS NOT NULL AND co2 <> -1 AND VClass IS NOT NULL AND year IS NOT NULL
GROUP BY VClass, year
