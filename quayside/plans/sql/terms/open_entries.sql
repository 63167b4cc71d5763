-- The entries of open runs, each with the outcome and row count of its file.
SELECT e.*,
       CASE WHEN source_table IS NULL OR target IS NULL OR snapshot IS NULL OR s3_key IS NULL
                THEN 'incomplete'
            WHEN names IS NULL THEN 'no_schema'
            WHEN has_lines IS NULL THEN 'missing_file'
            WHEN bad_lines > 0 THEN 'bad_file'
            ELSE 'ingested' END AS outcome,
       if(outcome = 'ingested', coalesce(data_lines, 0), 0) AS row_count
FROM entries e
LEFT JOIN schemas USING (source_table)
LEFT JOIN (SELECT DISTINCT s3_key, true AS has_lines FROM file_lines) USING (s3_key)
LEFT JOIN file_verdicts USING (s3_key, source_table)
WHERE run_state = 'RUNNING'
