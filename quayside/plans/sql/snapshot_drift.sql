SELECT table_id, strftime(l.snapshot, '%Y%m%d%H%M%S') AS load_snapshot,
       strftime(t.snapshot, '%Y%m%d%H%M%S') AS dispatch_snapshot,
       count(*) FILTER (NOT is_cdc) AS full_loads, count(*) FILTER (is_cdc) AS change_loads,
       sum(s3_size)::BIGINT AS total_bytes
FROM load_ledger l JOIN source_tables t ON t.id = l.table_id
WHERE status = 'ready' AND load_snapshot <> dispatch_snapshot
GROUP BY ALL
