-- uses: site_area_pairs
-- Areas and residents in the 0-2, 2-5 and 5-10 km rings of each site.
SELECT store_id,
       CAST(CASE WHEN distance_m <= 2000 THEN 2000 WHEN distance_m <= 5000 THEN 5000 ELSE 10000 END AS BIGINT) AS band_upper_m,
       COUNT(*) AS n_areas, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS population
FROM pairs GROUP BY 1, 2
