SELECT DISTINCT efid, id, salesArea, score, scoreAlt, smartwayScore, standard, stdText
FROM emission_extracts
