WITH stuck AS (
    SELECT id, status AS old_status, modified,
           (SELECT count(DISTINCT run_id) FROM entries
            WHERE load_id = id AND run_state IN ('FAILED', 'REJECTED')) AS attempts
    FROM load_ledger
    WHERE status IN ('ingesting', 'ingesting_error') AND modified < TIMESTAMP '2024-02-29 23:00:00'
      AND NOT EXISTS (SELECT 1 FROM entries
                      WHERE load_id = id AND run_state IN ('SUCCEEDED', 'RUNNING'))
)
SELECT id, attempts, old_status, if(attempts <= 3, 'ready', 'ingesting_error') AS status,
       if(status = old_status, modified, TIMESTAMP '2024-03-01') AS modified
FROM stuck
