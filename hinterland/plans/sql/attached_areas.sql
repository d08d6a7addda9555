-- fragment
-- uses: census_conflated, centroids_wgs84
-- Conflated areas with land hectares, local authority and WGS84 centroid.
attached AS (
  SELECT c.*, m.land_hectares AS LandAreaHect, m.ltla22nm AS LA22,
         w.longitude AS c_lon, w.latitude AS c_lat
  FROM conflated c
  LEFT JOIN area_measures m ON m.oa21cd = c.Output_Areas
  LEFT JOIN centroids_wgs84 w ON w.oa21cd = c.Output_Areas
)
