-- Postcodes live on census day.
SELECT pcds, oa21cd, latitude, longitude FROM postcodes
WHERE introduced <= TIMESTAMP '2021-03-21 00:00:00'
  AND (terminated IS NULL OR terminated > TIMESTAMP '2021-03-21 00:00:00')
