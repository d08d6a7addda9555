-- uses: site_area_pairs
-- Pairs of sites sharing catchment areas, with the shared residents.
, pop AS (
  SELECT store_id, SUM(TS001Code_1 + TS001Code_2) AS K10Totalpop FROM pairs GROUP BY store_id
),
shared AS (
  SELECT a.store_id AS store_a, b.store_id AS store_b, COUNT(*) AS shared_areas,
         CAST(SUM(a.TS001Code_1 + a.TS001Code_2) AS BIGINT) AS shared_population
  FROM pairs a JOIN pairs b ON a.Output_Areas = b.Output_Areas AND a.store_id < b.store_id
  GROUP BY 1, 2
)
SELECT s.store_a, s.store_b, s.shared_areas, s.shared_population,
       s.shared_population / NULLIF(p.K10Totalpop, 0) AS share_of_a
FROM shared s LEFT JOIN pop p ON p.store_id = s.store_a
