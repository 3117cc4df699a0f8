every_emission AS (
  SELECT DISTINCT * EXCLUDE (file_id, load_date) FROM emission_rows),
full_means AS (
  SELECT id, avg(score) AS score, avg(scoreAlt) AS scoreAlt, avg(smartwayScore) AS smartwayScore
  FROM every_emission WHERE id IS NOT NULL GROUP BY id)
SELECT v.make, v.year, avg(n.score) AS score, avg(n.scoreAlt) AS scoreAlt, avg(n.smartwayScore) AS smartwayScore,
       avg(m.score) AS old_score, avg(m.scoreAlt) AS old_scoreAlt, avg(m.smartwayScore) AS old_smartwayScore
FROM silver_vehicles v LEFT JOIN vehicle_means m ON v.id = m.id LEFT JOIN full_means n ON v.id = n.id
WHERE v.make IS NOT NULL AND v.year IS NOT NULL
GROUP BY v.make, v.year
