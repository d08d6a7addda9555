-- Areas each input lacks, against every area code in any input.
, seen AS (
  SELECT output_areas AS code, topic AS source FROM area_counts
  UNION ALL SELECT geography_code, 'area_ages' FROM area_ages
),
flags AS (
  SELECT code,
    MAX(CASE WHEN source = 'TS001' THEN 1 ELSE 0 END) AS f1, MAX(CASE WHEN source = 'TS044' THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN source = 'TS062' THEN 1 ELSE 0 END) AS f3, MAX(CASE WHEN source = 'TS063' THEN 1 ELSE 0 END) AS f4,
    MAX(CASE WHEN source = 'TS066' THEN 1 ELSE 0 END) AS f5, MAX(CASE WHEN source = 'area_ages' THEN 1 ELSE 0 END) AS f6
  FROM seen GROUP BY code
),
t AS (SELECT COUNT(*) AS u, SUM(f1) AS s1, SUM(f2) AS s2, SUM(f3) AS s3, SUM(f4) AS s4, SUM(f5) AS s5, SUM(f6) AS s6,
             SUM(f1 * f2 * f3 * f4 * f5 * f6) AS s7 FROM flags)
SELECT source, CAST(n AS BIGINT) AS n_present, CAST(u - n AS BIGINT) AS n_missing FROM (
  SELECT 'TS001' AS source, s1 AS n, u FROM t UNION ALL SELECT 'TS044', s2, u FROM t
  UNION ALL SELECT 'TS062', s3, u FROM t UNION ALL SELECT 'TS063', s4, u FROM t
  UNION ALL SELECT 'TS066', s5, u FROM t UNION ALL SELECT 'area_ages', s6, u FROM t
  UNION ALL SELECT 'conflated', s7, u FROM t)
