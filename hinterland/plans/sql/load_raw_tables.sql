-- Row counts of the six raw tables.
SELECT 'shops' AS table_name, COUNT(*) AS row_count FROM shops
UNION ALL SELECT 'area_counts', COUNT(*) FROM area_counts
UNION ALL SELECT 'area_ages', COUNT(*) FROM area_ages
UNION ALL SELECT 'area_centroids', COUNT(*) FROM area_centroids
UNION ALL SELECT 'area_measures', COUNT(*) FROM area_measures
UNION ALL SELECT 'postcodes', COUNT(*) FROM postcodes
