SELECT salesArea, score, count(*) AS rows FROM silver_emissions GROUP BY salesArea, score
