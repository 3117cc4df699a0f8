SELECT folded, make, rows FROM (
  SELECT lower(regexp_replace(make, '^\s+|\s+$', '', 'g')) AS folded, make, count(*) AS rows,
         count(*) OVER (PARTITION BY lower(regexp_replace(make, '^\s+|\s+$', '', 'g'))) AS texts
  FROM silver_vehicles WHERE make IS NOT NULL GROUP BY make) m
WHERE texts >= 2
