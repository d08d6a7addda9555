-- uses: site_area_pairs
-- Areas and residents within 10 km of each site.
SELECT store_id AS Store, COUNT(Output_Areas) AS k10_OAs,
       CAST(SUM(TS001Code_1 + TS001Code_2) AS BIGINT) AS K10Totalpop
FROM pairs GROUP BY store_id
ORDER BY K10Totalpop DESC NULLS LAST, Store
