-- uses: site_area_pairs
-- Each site's nearest area centroid, ties to the smaller area code.
, ranked AS (
  SELECT store_id, Output_Areas, LA22, distance_m,
         ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY distance_m, Output_Areas) AS r
  FROM all_dist
)
SELECT store_id, Output_Areas, LA22, distance_m FROM ranked WHERE r = 1
