-- uses: site_area_pairs
-- Every site and area within 10 km, with the distance.
SELECT store_id, Output_Areas, distance_m FROM pairs
