SELECT s3_key, string_split(s3_key, '/')[-1] AS identifier,
       sum(strlen(line) + 1)::BIGINT AS s3_size,
       coalesce((SELECT date_trunc('second', max(s3_modified)) FROM object_versions v
                 WHERE v.s3_key = f.s3_key), TIMESTAMP '2024-03-01') AS s3_modified
FROM file_lines f
GROUP BY s3_key
