v AS (SELECT DISTINCT r.* EXCLUDE (file_id) FROM vehicle_rows r JOIN vehicle_first f
        ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load WHERE r.make IS NOT NULL AND r.year IS NOT NULL),
m AS (SELECT * FROM vehicle_means JOIN emission_first USING (id)),
touched AS (SELECT make, year, load_date AS d FROM v
            UNION SELECT v.make, v.year, greatest(v.load_date, m.first_load) FROM v JOIN m ON v.id = m.id)
SELECT t.d AS load_date, t.make, t.year, avg(v.co2) AS co2, avg(v.barrels08) AS barrels08,
       avg(m.score) AS score, avg(m.scoreAlt) AS scoreAlt, avg(m.smartwayScore) AS smartwayScore,
       t.d = min(v.load_date) AS is_new
FROM touched t JOIN v ON v.make = t.make AND v.year = t.year AND v.load_date <= t.d
LEFT JOIN m ON v.id = m.id AND m.first_load <= t.d
GROUP BY t.d, t.make, t.year
