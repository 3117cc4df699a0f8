vehicle_files AS (
  SELECT file_id, load_date FROM delivered WHERE dataset = 'vehicles'),
emission_files AS (
  SELECT file_id, load_date FROM delivered WHERE dataset = 'emissions'),
vehicle_rows AS (
  SELECT x.*, f.load_date FROM vehicle_extracts x JOIN vehicle_files f ON x.file_id = f.file_id),
emission_rows AS (
  SELECT x.*, f.load_date FROM emission_extracts x JOIN emission_files f ON x.file_id = f.file_id),
vehicle_first AS (SELECT id, min(load_date) AS first_load FROM vehicle_rows GROUP BY id),
emission_first AS (SELECT id, min(load_date) AS first_load FROM emission_rows GROUP BY id),
bronze_vehicles AS (
  SELECT r.* EXCLUDE (file_id, load_date) FROM vehicle_rows r
  JOIN vehicle_first f ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
bronze_emissions AS (
  SELECT r.* EXCLUDE (file_id, load_date) FROM emission_rows r
  JOIN emission_first f ON r.id IS NOT DISTINCT FROM f.id AND r.load_date = f.first_load),
silver_vehicles AS (SELECT DISTINCT * FROM bronze_vehicles),
silver_emissions AS (
  SELECT efid, id, salesArea, CAST(score AS BIGINT) AS score, CAST(scoreAlt AS BIGINT) AS scoreAlt,
         CAST(smartwayScore AS BIGINT) AS smartwayScore,
         coalesce(standard, 'None') AS standard, coalesce(stdText, 'None') AS stdText
  FROM (SELECT DISTINCT * FROM bronze_emissions) d),
vehicle_means AS (
  SELECT id, avg(score) AS score, avg(scoreAlt) AS scoreAlt, avg(smartwayScore) AS smartwayScore
  FROM silver_emissions WHERE id IS NOT NULL GROUP BY id)
