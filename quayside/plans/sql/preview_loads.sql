SELECT 'pending' AS action, l.id AS load_id, table_id, s3_prefix, s3_key, s3_modified, s3_size
FROM load_ledger l JOIN source_tables t ON t.id = l.table_id
WHERE status = 'ready'
UNION ALL
SELECT 'insert', NULL, table_id, s3_prefix, s3_key, s3_modified, s3_size FROM added_loads
