SELECT is_cdc, snapshot, identifier, count(DISTINCT run_id) AS run_count,
       count(*) - count(run_id) AS row_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN run_count = 0 THEN 'unexplained'
            WHEN run_count > 1 THEN 'written_again' ELSE 'ok' END AS verdict
FROM (
    SELECT is_cdc, snapshot, identifier, run_id FROM entries
    WHERE run_state = 'SUCCEEDED' AND s3_prefix = 'vendor/SAMPLE'
      AND snapshot IS NOT NULL AND s3_key IS NOT NULL
    UNION ALL SELECT false, snapshot, identifier, NULL FROM sample_rows
    UNION ALL SELECT true, snapshot, identifier, NULL FROM sample_changes
)
GROUP BY is_cdc, snapshot, identifier
