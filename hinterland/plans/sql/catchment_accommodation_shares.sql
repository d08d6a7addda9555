-- uses: site_area_pairs
-- Households of each accommodation type within 10 km of each site, with shares.
, cells AS (
  SELECT p.store_id, c.category_code, c.observation
  FROM (SELECT DISTINCT store_id, Output_Areas FROM pairs) p
  JOIN area_counts c ON c.output_areas = p.Output_Areas AND c.topic = 'TS044' AND c.category_code BETWEEN 1 AND 8
),
codes AS (SELECT DISTINCT category_code FROM area_counts WHERE topic = 'TS044' AND category_code BETWEEN 1 AND 8),
site_codes AS (SELECT s.store_id, k.category_code FROM (SELECT DISTINCT store_id FROM pairs) s, codes k),
sums AS (
  SELECT sc.store_id, sc.category_code, CAST(SUM(c.observation) AS BIGINT) AS households
  FROM site_codes sc LEFT JOIN cells c ON c.store_id = sc.store_id AND c.category_code = sc.category_code
  GROUP BY 1, 2
)
SELECT store_id, category_code, households,
       households / NULLIF(SUM(COALESCE(households, 0)) OVER (PARTITION BY store_id), 0) AS share
FROM sums
