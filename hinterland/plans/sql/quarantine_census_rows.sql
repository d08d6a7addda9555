-- Every long census row with the first failing check, repeats after the first copy.
, numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, output_areas_code, output_areas, category_code, category, observation) AS rn
  FROM area_counts
)
SELECT topic, output_areas_code, category_code, observation,
       CASE WHEN observation IS NULL THEN 'null_observation'
            WHEN observation < 0 THEN 'negative_observation'
            WHEN topic NOT IN ('TS001', 'TS044', 'TS062', 'TS063', 'TS066') THEN 'unknown_topic'
            WHEN rn > 1 THEN 'repeat' END AS reason
FROM numbered
