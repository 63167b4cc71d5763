SELECT load_id, count(DISTINCT run_id) AS run_count, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(DISTINCT snapshot) AS snapshot_count
FROM entries
WHERE load_id IS NOT NULL AND run_state IN ('SUCCEEDED', 'RUNNING')
GROUP BY load_id
HAVING run_count > 1
