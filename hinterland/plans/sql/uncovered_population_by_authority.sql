-- uses: site_area_pairs
-- Per authority: residents and the share more than 10 km from every site.
, flagged AS (
  SELECT a.*, a.Output_Areas IN (SELECT Output_Areas FROM pairs) AS covered
  FROM attached a WHERE a.c_lat IS NOT NULL AND a.c_lon IS NOT NULL
),
agg AS (
  SELECT LA22, COUNT(*) AS n_areas, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS population,
         CAST(SUM(CASE WHEN NOT covered THEN TS001Code_1 + TS001Code_2 END) AS BIGINT) AS unc
  FROM flagged GROUP BY LA22
)
SELECT LA22, n_areas, population,
       COALESCE(unc, CASE WHEN population IS NOT NULL THEN 0 END) AS uncovered_population,
       COALESCE(unc, CASE WHEN population IS NOT NULL THEN 0 END) / NULLIF(population, 0) AS uncovered_share
FROM agg
