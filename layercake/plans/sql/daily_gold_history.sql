days AS (SELECT DISTINCT load_date AS d FROM delivered
         WHERE dataset IN ('vehicles', 'emissions')),
v_asof AS (SELECT d.d, r.* FROM days d JOIN vehicle_rows r ON r.load_date <= d.d),
v_first AS (SELECT d, id, min(load_date) AS first_load FROM v_asof GROUP BY d, id),
sv AS (SELECT DISTINCT r.* EXCLUDE (file_id, load_date) FROM v_asof r JOIN v_first f
         ON r.d = f.d AND r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
e_asof AS (SELECT d.d, r.* FROM days d JOIN emission_rows r ON r.load_date <= d.d),
e_first AS (SELECT d, id, min(load_date) AS first_load FROM e_asof GROUP BY d, id),
se AS (SELECT DISTINCT r.* EXCLUDE (file_id, load_date) FROM e_asof r JOIN e_first f
         ON r.d = f.d AND r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
m AS (SELECT d, id, avg(score) AS score, avg(scoreAlt) AS scoreAlt, avg(smartwayScore) AS smartwayScore
      FROM se WHERE id IS NOT NULL GROUP BY d, id)
SELECT v.d AS load_date, v.make, v.year, avg(v.co2) AS co2, avg(v.barrels08) AS barrels08,
       avg(m.score) AS score, avg(m.scoreAlt) AS scoreAlt, avg(m.smartwayScore) AS smartwayScore
FROM sv v LEFT JOIN m ON m.d = v.d AND m.id = v.id
WHERE v.make IS NOT NULL AND v.year IS NOT NULL
GROUP BY v.d, v.make, v.year
