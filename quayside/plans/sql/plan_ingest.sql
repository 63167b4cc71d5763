SELECT id AS load_id, name, s3_prefix, strftime(table_snapshot, '%Y%m%d%H%M%S') AS snapshot,
       s3_key AS load_s3_key, s3_size AS load_size, is_cdc AS load_is_cdc,
       if(batch_id < 10, 'ingesting', 'ready') AS status,
       if(batch_id < 10, batch_id, NULL) AS batch_id, if(batch_id < 10, position, NULL) AS position
FROM batched_loads
