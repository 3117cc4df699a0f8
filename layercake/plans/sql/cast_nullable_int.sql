SELECT file_id, id, CAST(score AS BIGINT) AS score, CAST(scoreAlt AS BIGINT) AS scoreAlt,
       CAST(smartwayScore AS BIGINT) AS smartwayScore
FROM emission_extracts
