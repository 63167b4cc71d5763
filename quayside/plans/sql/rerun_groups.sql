WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.run_id AS here, b.run_id AS there
    FROM entries a JOIN entries b USING (s3_prefix, is_cdc, snapshot, identifier)
), reached (origin, run_id) AS (
    SELECT run_id, run_id FROM job_runs
    UNION
    SELECT origin, there FROM reached JOIN links ON here = run_id WHERE there > origin
)
SELECT run_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY run_id) AS replay_order
FROM (SELECT run_id, min(origin) AS group_id FROM reached GROUP BY run_id)
