-- Distinct category codes of each topic and their pivot column names.
SELECT topic, category_code,
       topic || 'Code_' || CASE WHEN category_code < 0 THEN 'minus_' || CAST(-category_code AS VARCHAR) ELSE CAST(category_code AS VARCHAR) END AS column_name,
       COUNT(*) AS n_rows
FROM area_counts WHERE category_code IS NOT NULL
GROUP BY topic, category_code
