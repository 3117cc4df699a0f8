SELECT year, count(DISTINCT id) AS vehicles,
       count(DISTINCT CASE WHEN atvType = 'EV' THEN id END) AS electric,
       count(DISTINCT CASE WHEN atvType = 'EV' THEN id END) / nullif(count(DISTINCT id), 0) AS share
FROM silver_vehicles WHERE year IS NOT NULL GROUP BY year
