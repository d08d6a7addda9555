-- National totals per topic and category, with shares of the topic.
, t AS (
  SELECT topic, category_code, MIN(category) AS category, SUM(observation) AS total
  FROM area_counts WHERE category_code IS NOT NULL GROUP BY topic, category_code
)
SELECT topic, category_code, category, CAST(total AS BIGINT) AS total,
       total / NULLIF(SUM(total) OVER (PARTITION BY topic), 0) AS share
FROM t
