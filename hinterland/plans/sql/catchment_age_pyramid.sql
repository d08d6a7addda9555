-- uses: site_area_pairs
-- Residents of each age band within 10 km of each site, with the share of all ages.
, long AS (
  SELECT store_id, 1 AS band, Age__Aged_4_years_and_under AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 2 AS band, Age__Aged_5_to_9_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 3 AS band, Age__Aged_10_to_14_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 4 AS band, Age__Aged_15_to_19_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 5 AS band, Age__Aged_20_to_24_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 6 AS band, Age__Aged_25_to_29_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 7 AS band, Age__Aged_30_to_34_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 8 AS band, Age__Aged_35_to_39_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 9 AS band, Age__Aged_40_to_44_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 10 AS band, Age__Aged_45_to_49_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 11 AS band, Age__Aged_50_to_54_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 12 AS band, Age__Aged_55_to_59_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 13 AS band, Age__Aged_60_to_64_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 14 AS band, Age__Aged_65_to_69_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 15 AS band, Age__Aged_70_to_74_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 16 AS band, Age__Aged_75_to_79_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 17 AS band, Age__Aged_80_to_84_years AS persons, Age__Total AS total FROM pairs
  UNION ALL SELECT store_id, 18 AS band, Age__Aged_85_years_and_over AS persons, Age__Total AS total FROM pairs
)
SELECT store_id, CAST(band AS BIGINT) AS band, CAST(SUM(persons) AS BIGINT) AS persons,
       SUM(persons) / NULLIF(SUM(total), 0) AS share
FROM long GROUP BY store_id, band
