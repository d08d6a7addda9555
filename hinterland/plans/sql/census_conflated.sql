-- fragment
-- Areas present in all five census topics and in the age table, with the
-- residence-type and accommodation-type cells the catchment features use.
pvt AS (
  SELECT output_areas AS Output_Areas,
    CAST(SUM(CASE WHEN topic = 'TS001' AND category_code = 1 THEN observation END) AS BIGINT) AS TS001Code_1,
    CAST(SUM(CASE WHEN topic = 'TS001' AND category_code = 2 THEN observation END) AS BIGINT) AS TS001Code_2,
    CAST(SUM(CASE WHEN topic = 'TS044' AND category_code = 1 THEN observation END) AS BIGINT) AS TS044Code_1,
    CAST(SUM(CASE WHEN topic = 'TS044' AND category_code = 2 THEN observation END) AS BIGINT) AS TS044Code_2
  FROM area_counts
  WHERE topic IN ('TS001', 'TS044', 'TS062', 'TS063', 'TS066')
  GROUP BY output_areas
  HAVING COUNT(CASE WHEN topic = 'TS001' THEN 1 END) > 0
     AND COUNT(CASE WHEN topic = 'TS044' THEN 1 END) > 0
     AND COUNT(CASE WHEN topic = 'TS062' THEN 1 END) > 0
     AND COUNT(CASE WHEN topic = 'TS063' THEN 1 END) > 0
     AND COUNT(CASE WHEN topic = 'TS066' THEN 1 END) > 0
),
ages AS (
  SELECT DISTINCT * FROM area_ages
),
conflated AS (
  SELECT p.*, a.* EXCLUDE (date, geography, geography_code)
  FROM pvt p JOIN ages a ON a.geography_code = p.Output_Areas
)
