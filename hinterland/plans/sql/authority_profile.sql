-- uses: attached_areas
-- Per local authority: areas, residents, land, density and age shares.
SELECT LA22, COUNT(*) AS n_areas, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS population,
       SUM(LandAreaHect) AS hectares,
       SUM(Age__Total) / NULLIF(SUM(LandAreaHect), 0) AS density,
       (SUM(Age__Aged_4_years_and_under) + SUM(Age__Aged_5_to_9_years) + SUM(Age__Aged_10_to_14_years)) / NULLIF(SUM(Age__Total), 0) AS share_0_14,
       (SUM(Age__Aged_65_to_69_years) + SUM(Age__Aged_70_to_74_years) + SUM(Age__Aged_75_to_79_years)
        + SUM(Age__Aged_80_to_84_years) + SUM(Age__Aged_85_years_and_over)) / NULLIF(SUM(Age__Total), 0) AS share_65_over
FROM attached GROUP BY LA22
