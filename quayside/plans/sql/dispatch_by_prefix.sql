SELECT s3_prefix, row_number() OVER (PARTITION BY s3_prefix ORDER BY s3_key) - 1 AS position,
       s3_key, count(*) OVER (PARTITION BY s3_prefix) AS key_count
FROM load_ledger l JOIN source_tables t ON t.id = l.table_id
WHERE status = 'ready'
