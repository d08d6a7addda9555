-- uses: site_area_pairs
-- Each area's nearest site at any distance, ties to the smaller site id.
, ranked AS (
  SELECT Output_Areas, store_id, distance_m,
         ROW_NUMBER() OVER (PARTITION BY Output_Areas ORDER BY distance_m, store_id) AS r
  FROM all_dist
)
SELECT Output_Areas, store_id, distance_m FROM ranked WHERE r = 1
