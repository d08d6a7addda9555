-- uses: attached_areas
-- The 100 areas with the most residents per hectare.
, dense AS (
  SELECT Output_Areas, LA22, Age__Total / LandAreaHect AS density
  FROM attached WHERE Age__Total IS NOT NULL AND LandAreaHect > 0
),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY density DESC, Output_Areas) AS rank FROM dense)
SELECT CAST(rank AS BIGINT) AS rank, Output_Areas, LA22, density FROM ranked WHERE rank <= 100
