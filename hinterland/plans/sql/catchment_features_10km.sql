-- uses: site_area_pairs
-- The twelve catchment features per site, formulas as written.
SELECT store_id AS Store,
  COUNT(Output_Areas) AS k10_OAs,
  CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS K10Totalpop,
  SUM(TS001Code_2) / NULLIF(SUM(TS001Code_1 + TS001Code_2), 0) AS K10PercComm,
  SUM(Age__Total) / NULLIF(SUM(LandAreaHect), 0) AS K10NumPerHect,
  SUM(Age__Aged_4_years_and_under) / NULLIF(SUM(Age__Total), 0) AS K10Perc0_4,
  SUM(Age__Aged_5_to_9_years) + SUM(Age__Aged_10_to_14_years) / NULLIF(SUM(Age__Total), 0) AS K10Percc5_14,
  SUM(Age__Aged_25_to_29_years) + SUM(Age__Aged_30_to_34_years) + SUM(Age__Aged_35_to_39_years) + SUM(Age__Aged_40_to_44_years) / NULLIF(SUM(Age__Total), 0) AS K10Percc25_44,
  SUM(Age__Aged_45_to_49_years) + SUM(Age__Aged_50_to_54_years) + SUM(Age__Aged_55_to_59_years) + SUM(Age__Aged_60_to_64_years) / NULLIF(SUM(Age__Total), 0) AS K10Percc45_64,
  SUM(Age__Aged_65_to_69_years) + SUM(Age__Aged_70_to_74_years) + SUM(Age__Aged_75_to_79_years) + SUM(Age__Aged_80_to_84_years) / NULLIF(SUM(Age__Total), 0) AS K10Percc65_84,
  SUM(Age__Aged_85_years_and_over) / NULLIF(SUM(Age__Total), 0) AS K10PercOver85,
  CAST(SUM(TS044Code_1 + TS044Code_2) AS BIGINT) AS K10L1to6Occ,
  SUM(TS044Code_1 + TS044Code_2) / NULLIF(SUM(TS001Code_1 + TS001Code_2), 0) AS K101to6prop
FROM pairs
GROUP BY store_id
ORDER BY K10Totalpop DESC NULLS LAST, Store
