-- Economic-activity pivot (codes -8 and 1 to 19).
SELECT output_areas AS Output_Areas,
       CAST(SUM(CASE WHEN category_code = -8 THEN observation END) AS BIGINT) AS TS066Code_minus_8,
       CAST(SUM(CASE WHEN category_code = 1 THEN observation END) AS BIGINT) AS TS066Code_1,
       CAST(SUM(CASE WHEN category_code = 2 THEN observation END) AS BIGINT) AS TS066Code_2,
       CAST(SUM(CASE WHEN category_code = 3 THEN observation END) AS BIGINT) AS TS066Code_3,
       CAST(SUM(CASE WHEN category_code = 4 THEN observation END) AS BIGINT) AS TS066Code_4,
       CAST(SUM(CASE WHEN category_code = 5 THEN observation END) AS BIGINT) AS TS066Code_5,
       CAST(SUM(CASE WHEN category_code = 6 THEN observation END) AS BIGINT) AS TS066Code_6,
       CAST(SUM(CASE WHEN category_code = 7 THEN observation END) AS BIGINT) AS TS066Code_7,
       CAST(SUM(CASE WHEN category_code = 8 THEN observation END) AS BIGINT) AS TS066Code_8,
       CAST(SUM(CASE WHEN category_code = 9 THEN observation END) AS BIGINT) AS TS066Code_9,
       CAST(SUM(CASE WHEN category_code = 10 THEN observation END) AS BIGINT) AS TS066Code_10,
       CAST(SUM(CASE WHEN category_code = 11 THEN observation END) AS BIGINT) AS TS066Code_11,
       CAST(SUM(CASE WHEN category_code = 12 THEN observation END) AS BIGINT) AS TS066Code_12,
       CAST(SUM(CASE WHEN category_code = 13 THEN observation END) AS BIGINT) AS TS066Code_13,
       CAST(SUM(CASE WHEN category_code = 14 THEN observation END) AS BIGINT) AS TS066Code_14,
       CAST(SUM(CASE WHEN category_code = 15 THEN observation END) AS BIGINT) AS TS066Code_15,
       CAST(SUM(CASE WHEN category_code = 16 THEN observation END) AS BIGINT) AS TS066Code_16,
       CAST(SUM(CASE WHEN category_code = 17 THEN observation END) AS BIGINT) AS TS066Code_17,
       CAST(SUM(CASE WHEN category_code = 18 THEN observation END) AS BIGINT) AS TS066Code_18,
       CAST(SUM(CASE WHEN category_code = 19 THEN observation END) AS BIGINT) AS TS066Code_19
FROM area_counts WHERE topic = 'TS066'
GROUP BY output_areas
