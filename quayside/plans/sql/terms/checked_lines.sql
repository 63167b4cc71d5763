-- Every data line as read under each schema that its owner, a load or a run gives its file.
WITH readings AS (
    SELECT s3_key, source_table FROM owners
    UNION SELECT s3_key, source_table FROM entries
    UNION SELECT s3_key, 'incoming__' || name || if(is_cdc, '__cdc', '')
    FROM load_ledger JOIN source_tables ON table_id = source_tables.id WHERE status = 'ready'
)
SELECT *,
       [names[i] FOR i IN range(1, len(names) + 1) IF kinds[i] = 'int' AND not_int[i]][1]
           AS culprit,
       CASE WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN culprit IS NOT NULL THEN 'bad_int' END AS reason
FROM split_lines JOIN readings USING (s3_key) JOIN schemas USING (source_table)
WHERE NOT is_header
