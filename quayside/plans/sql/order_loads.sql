SELECT id AS load_id, row_number() OVER queue - 1 AS queue_position,
       (sum(s3_size) OVER queue - s3_size)::BIGINT AS bytes_ahead, s3_key AS load_s3_key,
       source_table, target, strftime(l.table_snapshot, '%Y%m%d%H%M%S') AS snapshot,
       string_split(s3_key, '/')[-1] AS identifier
FROM due_loads l JOIN folders USING (table_id, is_cdc)
WINDOW queue AS (ORDER BY s3_modified, s3_key, id)
