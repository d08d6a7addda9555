-- uses: site_area_pairs
-- Areas with a centroid and no site within 10 km.
SELECT Output_Areas, LA22, TS001Code_1 + TS001Code_2 AS population
FROM attached
WHERE c_lat IS NOT NULL AND c_lon IS NOT NULL
  AND Output_Areas NOT IN (SELECT Output_Areas FROM pairs)
