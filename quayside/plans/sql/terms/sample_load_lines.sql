-- The data lines of the sample table's full-load files.
SELECT s3_key, string_split(s3_key, '/')[-1] AS identifier,
       coalesce(len(fields) = 4 AND NOT not_int[1], false) AS is_good,
       try_cast(fields[1] AS INTEGER) AS sample_id, fields[2] AS sample_name,
       fields[3] AS inserted_dtm, fields[4] AS updated_dtm
FROM split_lines
WHERE NOT is_header AND starts_with(s3_key, 'incoming/vendor/SAMPLE/')
