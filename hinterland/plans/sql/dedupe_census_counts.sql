-- The long census table without exact repeats.
SELECT DISTINCT topic, output_areas_code, output_areas, category_code, category, observation FROM area_counts
