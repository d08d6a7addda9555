-- uses: attached_areas
-- Conflated areas with hectares, authority and centroid point.
SELECT Output_Areas, LandAreaHect, LA22,
       CASE WHEN c_lat IS NOT NULL AND c_lon IS NOT NULL THEN {'lon': c_lon, 'lat': c_lat} END AS centroid
FROM attached
