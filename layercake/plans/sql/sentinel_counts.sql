SELECT 'silver_vehicles' AS table_name, c AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE v = -1) AS minus_one, count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (SELECT 'co2' AS c, co2 AS v FROM silver_vehicles UNION ALL
      SELECT 'feScore', feScore FROM silver_vehicles UNION ALL
      SELECT 'ghgScore', ghgScore FROM silver_vehicles) x GROUP BY c
UNION ALL
SELECT 'silver_emissions', c, count(*), count(*) FILTER (WHERE v = -1), count(*) FILTER (WHERE v IS NULL)
FROM (SELECT 'score' AS c, score AS v FROM silver_emissions UNION ALL
      SELECT 'scoreAlt', scoreAlt FROM silver_emissions UNION ALL
      SELECT 'smartwayScore', smartwayScore FROM silver_emissions) y GROUP BY c
