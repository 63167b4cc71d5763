SELECT s3_key, s3_modified, s3_size, arrival_seq, table_id, is_cdc, is_marker,
       'ready' AS status, snapshot
FROM added_loads
