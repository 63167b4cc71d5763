WITH undeclared AS (
    SELECT *, regexp_replace(s3_key, '[^/]*$', '') AS folder
    FROM split_lines
    WHERE s3_key NOT IN (SELECT s3_key FROM owners JOIN schemas USING (source_table))
), headers AS (
    SELECT folder, fields FROM undeclared WHERE is_header
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY s3_key) = 1
), proposed AS (
    SELECT folder, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INTEGER AS ordinal
    FROM headers
)
SELECT p.folder, ordinal, column_name,
       if(count(fields[ordinal]) > 0 AND NOT bool_or(not_int[ordinal]), 'int', 'string')
           AS column_type,
       count(fields[ordinal]) AS value_count, count(line) - count(fields[ordinal]) AS null_count
FROM proposed p
LEFT JOIN undeclared u ON u.folder = p.folder AND NOT is_header AND len(fields) = width
GROUP BY p.folder, ordinal, column_name
