-- uses: site_area_pairs
-- Areas and residents around each site at 2, 5, 10 and 20 km.
, radii AS (SELECT * FROM (VALUES (2000), (5000), (10000), (20000)) AS r(radius_m))
SELECT store_id, CAST(radius_m AS BIGINT) AS radius_m, COUNT(*) AS n_areas,
       CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS population
FROM all_dist JOIN radii ON distance_m <= radius_m
GROUP BY store_id, radius_m
