-- The data lines of the sample table's change files.
SELECT s3_key, string_split(s3_key, '/')[-1] AS identifier,
       coalesce(len(fields) = 7 AND NOT not_int[4], false) AS is_good,
       fields[1] AS seq, fields[2] AS oper, fields[3] AS "timestamp",
       try_cast(fields[4] AS INTEGER) AS sample_id, fields[5] AS sample_name,
       fields[6] AS inserted_dtm, fields[7] AS updated_dtm
FROM split_lines
WHERE NOT is_header AND starts_with(s3_key, 'incoming/vendor/SAMPLE__cdc/')
