WITH closed AS (
    SELECT id, run_id, status AS old_status, created, modified,
           CASE WHEN status NOT IN ('ready', 'ingesting') THEN status
                WHEN run_state = 'SUCCEEDED' THEN 'ingested'
                WHEN run_state IN ('FAILED', 'REJECTED') THEN 'ingesting_error'
                WHEN run_state = 'RUNNING' THEN 'ingesting'
                ELSE status END AS new_status
    FROM load_ledger LEFT JOIN entries ON load_id = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1
)
SELECT id, run_id, old_status, new_status AS status, created,
       if(new_status = old_status, modified, TIMESTAMP '2024-03-01') AS modified
FROM closed
