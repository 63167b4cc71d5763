SELECT n.arrival_seq, n.s3_key,
       CASE WHEN n.s3_key IS NULL THEN 'invalid_event'
            WHEN NOT n.is_put THEN 'ignored'
            WHEN r.s3_modified IS NULL THEN 'missing_object'
            WHEN o.table_id IS NULL THEN 'unknown_table'
            WHEN a.arrival_seq IS NULL THEN 'duplicate'
            ELSE 'registered' END AS outcome,
       a.table_id, a.is_cdc, a.s3_modified, a.s3_size, a.snapshot
FROM notices n
LEFT JOIN arrivals r ON r.arrival_seq = n.arrival_seq
LEFT JOIN owners o ON o.s3_key = n.s3_key
LEFT JOIN added_loads a ON a.arrival_seq = n.arrival_seq
