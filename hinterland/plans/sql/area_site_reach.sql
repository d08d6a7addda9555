-- uses: site_area_pairs
-- Per area with a centroid: sites within 10 km and the nearest of their distances.
SELECT a.Output_Areas, COUNT(p.store_id) AS n_sites, MIN(p.distance_m) AS nearest_m
FROM attached a LEFT JOIN pairs p ON p.Output_Areas = a.Output_Areas
WHERE a.c_lat IS NOT NULL AND a.c_lon IS NOT NULL
GROUP BY a.Output_Areas
