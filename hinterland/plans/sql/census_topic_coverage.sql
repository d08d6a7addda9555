-- Per topic: areas, rows, codes, NULL observations and repeated rows.
SELECT topic, COUNT(DISTINCT output_areas) AS n_areas, COUNT(*) AS n_rows,
       COUNT(DISTINCT category_code) AS n_codes,
       COUNT(*) FILTER (WHERE observation IS NULL) AS n_null_observation,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM area_counts d WHERE d.topic = c.topic)) AS n_repeated_rows
FROM area_counts c GROUP BY topic
