-- Site coordinates, filled from the postcode lookup where missing.
, lookup AS (SELECT upper(regexp_replace(pcds, '\s', '', 'g')) AS pkey, latitude, longitude FROM postcodes)
SELECT s.store_id,
       CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.latitude ELSE l.latitude END AS latitude,
       CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN s.longitude ELSE l.longitude END AS longitude,
       CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN 'stored'
            WHEN l.pkey IS NOT NULL THEN 'postcode' END AS source
FROM shops s LEFT JOIN lookup l ON l.pkey = upper(regexp_replace(s.postcode, '\s', '', 'g'))
