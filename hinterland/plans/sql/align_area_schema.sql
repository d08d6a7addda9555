-- Residence-type pivot with the age columns added as NULLs.
SELECT output_areas AS Output_Areas,
       CAST(SUM(CASE WHEN category_code = 1 THEN observation END) AS BIGINT) AS TS001Code_1,
       CAST(NULL AS BIGINT) AS Age__Total
FROM area_counts WHERE topic = 'TS001'
GROUP BY output_areas
