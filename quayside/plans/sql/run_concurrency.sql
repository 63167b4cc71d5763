WITH launched AS (SELECT * FROM job_runs WHERE run_state <> 'REJECTED')
SELECT r.run_id, r.started_at, count(o.run_id) AS open_runs, open_runs >= 10 AS over_limit
FROM launched r
LEFT JOIN launched o ON (o.started_at, o.run_id) < (r.started_at, r.run_id)
                    AND coalesce(o.stopped_at, 'infinity') > r.started_at
GROUP BY r.run_id, r.started_at
