WITH compared AS (
    SELECT s3_key, source_table,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS caps,
           [translate(trim(coalesce(f, ''), ' '), caps, lower(caps)) FOR f IN fields] AS got,
           [translate(trim(n, ' '), caps, lower(caps)) FOR n IN names] AS wanted
    FROM split_lines JOIN owners USING (s3_key) JOIN schemas USING (source_table)
    WHERE is_header
), differing AS (
    SELECT *, list_sort(list_distinct([n FOR n IN wanted IF NOT list_contains(got, n)])) AS missing,
           list_sort(list_distinct([n FOR n IN got IF NOT list_contains(wanted, n)])) AS extra
    FROM compared
)
SELECT s3_key, source_table,
       CASE WHEN got IS NULL THEN 'unreadable'
            WHEN got = wanted THEN 'match'
            WHEN list_sort(got) = list_sort(wanted) THEN 'reordered'
            ELSE 'changed' END AS verdict,
       if(got IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
       if(got IS NULL, NULL, coalesce(array_to_string(extra, ','), '')) AS extra_columns
FROM differing
