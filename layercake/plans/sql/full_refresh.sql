SELECT v.make, v.year, avg(v.co2) AS co2, avg(v.barrels08) AS barrels08,
       avg(m.score) AS score, avg(m.scoreAlt) AS scoreAlt, avg(m.smartwayScore) AS smartwayScore
FROM silver_vehicles v LEFT JOIN vehicle_means m ON v.id = m.id
WHERE v.make IS NOT NULL AND v.year IS NOT NULL
GROUP BY v.make, v.year
