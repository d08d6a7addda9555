-- uses: census_conflated
-- Conflated areas with age columns refreshed from the age table.
SELECT c.Output_Areas,
       CASE WHEN a.geography_code IS NOT NULL THEN a.Age__Total ELSE c.Age__Total END AS Age__Total,
       CASE WHEN a.geography_code IS NOT NULL THEN a.Age__Aged_4_years_and_under ELSE c.Age__Aged_4_years_and_under END AS Age__Aged_4_years_and_under
FROM conflated c LEFT JOIN area_ages a ON a.geography_code = c.Output_Areas
