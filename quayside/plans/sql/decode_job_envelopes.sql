SELECT run_id, position, load_id, snapshot, load_size, is_cdc AS load_is_cdc, database_name,
       source_table, 's3://' || bucket || '/' || s3_key AS input_path,
       's3://' || bucket || '/' || target AS output_path, identifier
FROM entries
