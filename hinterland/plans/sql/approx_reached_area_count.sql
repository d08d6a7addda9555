-- uses: site_area_pairs
-- Distinct areas within 10 km of any site and their residents (exact).
, reached AS (SELECT * FROM attached WHERE Output_Areas IN (SELECT Output_Areas FROM pairs))
SELECT COUNT(*) AS est_areas, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS est_population FROM reached
