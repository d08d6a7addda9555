-- uses: centroids_wgs84
-- Centroid ids with WGS84 coordinates.
SELECT fid, oa21cd, latitude, longitude FROM centroids_wgs84
