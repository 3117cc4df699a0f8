SELECT * FROM emission_extracts
