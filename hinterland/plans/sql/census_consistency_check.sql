-- Residence-type totals against the age table's totals and band sums.
, ts AS (
  SELECT output_areas AS Output_Areas,
         SUM(CASE WHEN category_code = 1 THEN observation END) + SUM(CASE WHEN category_code = 2 THEN observation END) AS ts001_total
  FROM area_counts WHERE topic = 'TS001' GROUP BY output_areas
),
ag AS (
  SELECT geography_code AS Output_Areas, SUM(Age__Total) AS age_total, SUM(Age__Aged_4_years_and_under + Age__Aged_5_to_9_years + Age__Aged_10_to_14_years + Age__Aged_15_to_19_years + Age__Aged_20_to_24_years + Age__Aged_25_to_29_years + Age__Aged_30_to_34_years + Age__Aged_35_to_39_years + Age__Aged_40_to_44_years + Age__Aged_45_to_49_years + Age__Aged_50_to_54_years + Age__Aged_55_to_59_years + Age__Aged_60_to_64_years + Age__Aged_65_to_69_years + Age__Aged_70_to_74_years + Age__Aged_75_to_79_years + Age__Aged_80_to_84_years + Age__Aged_85_years_and_over) AS bands_total
  FROM area_ages GROUP BY geography_code
)
SELECT COALESCE(ts.Output_Areas, ag.Output_Areas) AS Output_Areas,
       CAST(ts001_total AS BIGINT) AS ts001_total, CAST(age_total AS BIGINT) AS age_total, CAST(bands_total AS BIGINT) AS bands_total,
       COALESCE(ts001_total IS NOT NULL AND age_total IS NOT NULL AND bands_total IS NOT NULL
                AND ts001_total = age_total AND age_total = bands_total, false) AS consistent
FROM ts FULL OUTER JOIN ag ON ts.Output_Areas = ag.Output_Areas
