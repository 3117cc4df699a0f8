SELECT year, any_value(n) AS n,
       min(co2) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(co2) FILTER (WHERE rn * 100 >= n * 90) AS p90
FROM (SELECT year, co2, count(*) OVER (PARTITION BY year) AS n,
             row_number() OVER (PARTITION BY year ORDER BY co2) AS rn
      FROM silver_vehicles WHERE co2 IS NOT NULL AND co2 <> -1 AND year IS NOT NULL) r
GROUP BY year
