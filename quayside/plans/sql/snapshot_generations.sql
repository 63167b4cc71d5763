SELECT table_id, snapshot, row_number() OVER in_order AS generation,
       lead(snapshot) OVER in_order AS next_snapshot,
       count(*) FILTER (NOT is_cdc) AS full_loads, count(*) FILTER (is_cdc) AS change_loads,
       sum(s3_size)::BIGINT AS total_bytes,
       full_loads > 0 AND count(DISTINCT s3_key) FILTER (NOT is_cdc)
           = count(DISTINCT s3_key) FILTER (NOT is_cdc AND status = 'ingested') AS complete
FROM load_ledger
GROUP BY table_id, snapshot
WINDOW in_order AS (PARTITION BY table_id ORDER BY snapshot)
