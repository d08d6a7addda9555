-- uses: site_area_pairs
-- Residents per socio-economic class, occupation and activity category within 10 km of each site.
, cells AS (
  SELECT p.store_id, c.topic, c.category_code, c.observation
  FROM (SELECT DISTINCT store_id, Output_Areas FROM pairs) p
  JOIN area_counts c ON c.output_areas = p.Output_Areas AND c.topic IN ('TS062', 'TS063', 'TS066')
),
codes AS (SELECT DISTINCT topic, category_code FROM area_counts WHERE topic IN ('TS062', 'TS063', 'TS066') AND category_code IS NOT NULL),
site_codes AS (SELECT s.store_id, k.topic, k.category_code FROM (SELECT DISTINCT store_id FROM pairs) s, codes k),
sums AS (
  SELECT sc.store_id, sc.topic, sc.category_code, CAST(SUM(c.observation) AS BIGINT) AS persons
  FROM site_codes sc LEFT JOIN cells c
    ON c.store_id = sc.store_id AND c.topic = sc.topic AND c.category_code = sc.category_code
  GROUP BY 1, 2, 3
)
SELECT store_id, topic, category_code, persons,
       persons / NULLIF(SUM(COALESCE(persons, 0)) OVER (PARTITION BY store_id, topic), 0) AS share
FROM sums
