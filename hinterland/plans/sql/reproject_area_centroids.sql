-- uses: centroids_wgs84
-- Centroids with WGS84 latitude and longitude.
SELECT * FROM centroids_wgs84
