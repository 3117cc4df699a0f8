SELECT id, count(*) AS rows FROM emission_extracts WHERE id IS NOT NULL GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM emission_extracts)
