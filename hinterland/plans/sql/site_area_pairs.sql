-- fragment
-- uses: attached_areas
-- Every site with coordinates and every attached area with a centroid at most
-- 10 km apart, by brute-force haversine on a sphere of radius 6371008.8 m.
sites AS (
  SELECT store_id, latitude AS s_lat, longitude AS s_lon
  FROM shops WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pair_h AS (
  SELECT s.*, a.*,
    pow(sin((radians(a.c_lat) - radians(s.s_lat)) / 2), 2)
      + cos(radians(s.s_lat)) * cos(radians(a.c_lat)) * pow(sin((radians(a.c_lon) - radians(s.s_lon)) / 2), 2) AS h
  FROM sites s, attached a
  WHERE a.c_lat IS NOT NULL AND a.c_lon IS NOT NULL
),
all_dist AS (
  SELECT * EXCLUDE (h), 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_m
  FROM pair_h
),
pairs AS (
  SELECT * FROM all_dist WHERE distance_m <= 10000.0
)
