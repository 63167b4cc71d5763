-- Every known key that has an owner: the lowest live table whose folders hold it.
SELECT s3_key, folders.*, s3_key = marker AS is_marker
FROM (SELECT s3_key FROM object_versions UNION SELECT s3_key FROM load_ledger
      UNION SELECT s3_key FROM file_lines UNION SELECT s3_key FROM notices)
JOIN folders ON is_live AND starts_with(s3_key, folder)
QUALIFY row_number() OVER (PARTITION BY s3_key ORDER BY table_id) = 1
