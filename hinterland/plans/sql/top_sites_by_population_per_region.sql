-- uses: site_area_pairs
-- The five sites with the most residents within 10 km in each region.
, pop AS (
  SELECT store_id, CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS K10Totalpop FROM pairs GROUP BY store_id
),
ranked AS (
  SELECT s.region, p.store_id, p.K10Totalpop,
         ROW_NUMBER() OVER (PARTITION BY s.region ORDER BY p.K10Totalpop DESC, p.store_id) AS rank
  FROM pop p JOIN shops s ON s.store_id = p.store_id
  WHERE p.K10Totalpop IS NOT NULL
)
SELECT region, CAST(rank AS BIGINT) AS rank, store_id, K10Totalpop FROM ranked WHERE rank <= 5
