-- The declared columns of every source table, in order.
SELECT table_name AS source_table, list(column_name ORDER BY ordinal) AS names,
       list(column_type ORDER BY ordinal) AS kinds, list(ordinal ORDER BY ordinal) AS ordinals
FROM catalog_columns
GROUP BY table_name
