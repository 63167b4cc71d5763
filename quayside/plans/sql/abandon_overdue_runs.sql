SELECT id, table_id, s3_key, 'ingesting_error' AS status, created,
       TIMESTAMP '2024-03-01' AS modified
FROM load_ledger l
WHERE l.status = 'ingesting'
  AND EXISTS (SELECT 1 FROM entries WHERE load_id = id AND run_state = 'RUNNING')
  AND NOT EXISTS (
      SELECT 1 FROM entries
      WHERE load_id = id AND (run_state = 'SUCCEEDED'
                              OR run_state = 'RUNNING' AND started_at >= TIMESTAMP '2024-02-28')
  )
