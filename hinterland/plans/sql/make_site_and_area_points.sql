-- Shops with their point.
SELECT store_id, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {'lon': longitude, 'lat': latitude} END AS geom
FROM shops
