SELECT p.make, p.year, count(*) AS rows, avg(e.score) AS score, avg(e.scoreAlt) AS scoreAlt,
       avg(e.smartwayScore) AS smartwayScore
FROM (SELECT DISTINCT id, make, year FROM silver_vehicles
      WHERE id IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL) p
JOIN silver_emissions e ON p.id = e.id
GROUP BY p.make, p.year
