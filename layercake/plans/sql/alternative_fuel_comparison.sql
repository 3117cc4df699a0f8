dual AS (SELECT * FROM silver_vehicles WHERE fuelType2 IS NOT NULL),
rated AS (
  SELECT g.fuelType1, g.fuelType2, e.score, e.scoreAlt
  FROM (SELECT DISTINCT fuelType1, fuelType2, id FROM dual) g JOIN silver_emissions e ON g.id = e.id
  WHERE e.score <> -1 AND e.scoreAlt <> -1),
scores AS (SELECT fuelType1, fuelType2, avg(score) AS score, avg(scoreAlt) AS score_alt FROM rated GROUP BY ALL),
cars AS (
  SELECT fuelType1, fuelType2, count(DISTINCT id) AS vehicles,
         avg(co2) FILTER (co2 <> -1 AND co2A <> -1) AS co2, avg(co2A) FILTER (co2 <> -1 AND co2A <> -1) AS co2_alt,
         avg(fuelCost08) FILTER (fuelCostA08 IS NOT NULL) AS cost, avg(fuelCostA08) FILTER (fuelCost08 IS NOT NULL) AS cost_alt
  FROM dual GROUP BY ALL)
SELECT c.*, s.score, s.score_alt
FROM cars c LEFT JOIN scores s ON c.fuelType1 IS NOT DISTINCT FROM s.fuelType1 AND c.fuelType2 = s.fuelType2
