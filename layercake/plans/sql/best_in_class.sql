SELECT VClass, year, id, make, model, comb08 FROM (
  SELECT *, max(comb08) OVER (PARTITION BY VClass, year) AS best FROM silver_vehicles
  WHERE VClass IS NOT NULL AND year IS NOT NULL AND comb08 IS NOT NULL) s
WHERE comb08 = best
