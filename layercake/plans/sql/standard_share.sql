SELECT standard, count(DISTINCT id) AS vehicles,
       count(DISTINCT id) / (SELECT count(DISTINCT id) FROM silver_emissions) AS share
FROM silver_emissions WHERE id IS NOT NULL GROUP BY standard
