SELECT batch_id, count(*) AS load_count, sum(s3_size)::BIGINT AS total_bytes,
       arg_min(id, position) AS first_load_id, arg_max(id, position) AS last_load_id,
       json_object(
           'env', '{"GLUE_DATABASE_NAME": "lake", "S3_BUCKET": "landing-test"}',
           'input', concat('', json_object('tables', list({
               'name': name, 's3_prefix': s3_prefix,
               'snapshot': strftime(table_snapshot, '%Y%m%d%H%M%S'),
               'load_id': id, 'load_s3_key': s3_key, 'load_size': s3_size, 'load_is_cdc': is_cdc
           } ORDER BY position)))
       )::VARCHAR AS envelope
FROM batched_loads
GROUP BY batch_id
