SELECT s3_key, line_no, line, source_table, reason,
       if(reason = 'bad_int', culprit, NULL) AS column_name
FROM checked_lines SEMI JOIN owners USING (s3_key, source_table)
WHERE reason IS NOT NULL
