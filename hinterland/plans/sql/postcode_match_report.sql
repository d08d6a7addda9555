-- How site postcodes match the lookup.
, lookup AS (SELECT upper(regexp_replace(pcds, '\s', '', 'g')) AS pkey, pcds, terminated FROM postcodes),
m AS (
  SELECT s.store_id,
         CASE WHEN s.postcode IS NULL THEN 'null'
              WHEN e.pcds IS NOT NULL THEN 'exact'
              WHEN n.pkey IS NOT NULL THEN 'normalised'
              ELSE 'unmatched' END AS status,
         CASE WHEN e.pcds IS NOT NULL THEN e.terminated IS NOT NULL
              WHEN n.pkey IS NOT NULL THEN n.terminated IS NOT NULL ELSE false END AS term
  FROM shops s
  LEFT JOIN lookup e ON e.pcds = s.postcode
  LEFT JOIN lookup n ON n.pkey = upper(regexp_replace(s.postcode, '\s', '', 'g'))
)
SELECT status, COUNT(*) AS n_sites, CAST(SUM(CASE WHEN term THEN 1 ELSE 0 END) AS BIGINT) AS terminated FROM m GROUP BY status
