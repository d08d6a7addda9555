-- Sites with the lookup row of their normalised postcode.
, lookup AS (
  SELECT upper(regexp_replace(pcds, '\s', '', 'g')) AS pkey, * FROM postcodes
)
SELECT s.store_id, upper(regexp_replace(s.postcode, '\s', '', 'g')) AS postcode_key, l.pkey IS NOT NULL AS matched,
       l.latitude AS lookup_latitude, l.longitude AS lookup_longitude, l.oa21cd, l.ltla22cd, l.region_name,
       CASE WHEN l.pkey IS NOT NULL THEN l.terminated IS NOT NULL END AS terminated_flag
FROM shops s LEFT JOIN lookup l ON l.pkey = upper(regexp_replace(s.postcode, '\s', '', 'g'))
