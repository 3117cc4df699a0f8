SELECT r.id, count(*) AS lost_rows, count(DISTINCT r.efid) AS lost_families
FROM emission_rows r JOIN emission_first f ON r.id = f.id AND r.load_date > f.first_load
WHERE NOT EXISTS (
  SELECT 1 FROM bronze_emissions b WHERE b.id = r.id AND b =
      {'efid': r.efid, 'id': r.id, 'salesArea': r.salesArea, 'score': r.score,
       'scoreAlt': r.scoreAlt, 'smartwayScore': r.smartwayScore, 'standard': r.standard, 'stdText': r.stdText})
GROUP BY r.id
