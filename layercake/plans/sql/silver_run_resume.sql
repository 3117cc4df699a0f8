loads AS (SELECT DISTINCT load_date, dataset FROM delivered WHERE dataset IN ('vehicles', 'emissions')),
v AS (SELECT r.* EXCLUDE (file_id) FROM vehicle_rows r JOIN vehicle_first f
        ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
e AS (SELECT r.* EXCLUDE (file_id) FROM emission_rows r JOIN emission_first f
        ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
added AS (
  SELECT b.load_date, 'vehicles' AS dataset, count(*) AS bronze, any_value(s.n) AS silver
  FROM v b JOIN (SELECT load_date, count(*) AS n FROM (SELECT DISTINCT * FROM v) GROUP BY load_date) s USING (load_date) GROUP BY load_date
  UNION ALL
  SELECT b.load_date, 'emissions', count(*), any_value(s.n)
  FROM e b JOIN (SELECT load_date, count(*) AS n FROM (SELECT DISTINCT * FROM e) GROUP BY load_date) s USING (load_date) GROUP BY load_date)
SELECT l.load_date, l.dataset, coalesce(a.bronze, 0) AS bronze_rows, coalesce(a.silver, 0) AS silver_rows
FROM loads l LEFT JOIN added a USING (load_date, dataset)
