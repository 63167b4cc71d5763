-- Ready loads of registered tables whose files are more than 30 seconds old.
SELECT l.*, t.name, t.s3_prefix, t.snapshot AS table_snapshot
FROM load_ledger l JOIN source_tables t ON t.id = l.table_id
WHERE status = 'ready' AND s3_modified < TIMESTAMP '2024-02-29 23:59:30'
