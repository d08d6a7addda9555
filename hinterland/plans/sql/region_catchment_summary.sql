-- uses: site_area_pairs
-- Per region: sites with a catchment, mean and total 10 km population.
, pop AS (
  SELECT store_id, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS K10Totalpop FROM pairs GROUP BY store_id
)
SELECT s.region, COUNT(*) AS n_sites, AVG(p.K10Totalpop) AS mean_population,
       CAST(SUM(p.K10Totalpop) AS BIGINT) AS total_population
FROM pop p JOIN shops s ON s.store_id = p.store_id
GROUP BY s.region
