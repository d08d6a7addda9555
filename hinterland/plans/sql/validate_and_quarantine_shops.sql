-- Every site row with the first failing check.
, n AS (SELECT upper(trim(store_id)) AS nid, COUNT(*) AS c FROM shops GROUP BY 1)
SELECT s.store_id,
       r.reason IS NULL AS valid, r.reason
FROM shops s JOIN n ON n.nid = upper(trim(s.store_id)),
LATERAL (SELECT CASE WHEN n.c > 1 THEN 'duplicate_id'
                     WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'missing_coordinates'
                     WHEN s.latitude < -90 OR s.latitude > 90 THEN 'latitude_out_of_range'
                     WHEN s.longitude < -180 OR s.longitude > 180 THEN 'longitude_out_of_range' END AS reason) r
