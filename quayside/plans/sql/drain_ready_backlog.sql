SELECT id AS load_id, batch_id // 10 AS poll_no, batch_id % 10 AS batch_no, position,
       (sum(s3_size) OVER (PARTITION BY batch_id))::BIGINT AS batch_bytes
FROM batched_loads
