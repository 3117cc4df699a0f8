SELECT v.id, v.make, v.model, v.year, v.co2, v.barrels08, m.score, m.scoreAlt, m.smartwayScore
FROM silver_vehicles v LEFT JOIN vehicle_means m ON v.id = m.id
