SELECT p.make,
       avg(CASE WHEN e.salesArea = 1 THEN e.score END) AS area_1,
       avg(CASE WHEN e.salesArea = 3 THEN e.score END) AS area_3,
       avg(CASE WHEN e.salesArea = 7 THEN e.score END) AS area_7,
       avg(CASE WHEN e.salesArea = 9 THEN e.score END) AS area_9
FROM (SELECT DISTINCT id, make FROM silver_vehicles WHERE id IS NOT NULL AND make IS NOT NULL) p
JOIN silver_emissions e ON p.id = e.id
GROUP BY p.make
