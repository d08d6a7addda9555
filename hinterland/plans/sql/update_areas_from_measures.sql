-- uses: census_conflated
-- Conflated areas updated with hectares and authority where a measurement row matches.
SELECT c.Output_Areas, m.land_hectares AS LandAreaHect, m.ltla22nm AS LA22, m.oa21cd IS NOT NULL AS matched
FROM conflated c LEFT JOIN area_measures m ON m.oa21cd = c.Output_Areas
