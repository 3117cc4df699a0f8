SELECT file_id, id, coalesce(standard, 'None') AS standard, coalesce(stdText, 'None') AS stdText
FROM emission_extracts
