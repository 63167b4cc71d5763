WITH cells AS (
    SELECT source_table AS table_name, unnest(ordinals) AS ordinal, unnest(names) AS column_name,
           unnest(kinds) AS kind, unnest(fields) AS field
    FROM checked_lines SEMI JOIN owners USING (s3_key, source_table)
    WHERE reason IS NULL
), typed AS (
    SELECT *, if(kind = 'int', try_cast(field AS INTEGER), NULL) AS number,
           if(kind = 'int', NULL, field) AS text
    FROM cells
)
SELECT table_name, ordinal, column_name, count(*) AS row_count,
       count(*) - count(field) AS null_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
       min(number) AS min_int, max(number) AS max_int, max(length(text))::INTEGER AS max_length
FROM typed
GROUP BY ALL
