-- Residence-type pivot: one row per area with any TS001 row.
SELECT output_areas AS Output_Areas,
       CAST(SUM(CASE WHEN category_code = 1 THEN observation END) AS BIGINT) AS TS001Code_1,
       CAST(SUM(CASE WHEN category_code = 2 THEN observation END) AS BIGINT) AS TS001Code_2
FROM area_counts WHERE topic = 'TS001'
GROUP BY output_areas
