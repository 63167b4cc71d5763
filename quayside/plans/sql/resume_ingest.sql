WITH chosen AS (
    SELECT * FROM open_entries
    WHERE load_id IN (SELECT id FROM load_ledger WHERE status = 'ingesting')
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY run_id DESC, position) = 1
), filled AS (
    SELECT target, snapshot, identifier, sum(row_count)::BIGINT AS total
    FROM (SELECT DISTINCT target, snapshot, identifier, s3_key, row_count FROM chosen)
    GROUP BY ALL
)
SELECT load_id, run_id, snapshot, if(outcome = 'ingested', outcome, 'ingesting_error') AS status,
       if(outcome = 'ingested', total, NULL) AS partition_rows
FROM chosen LEFT JOIN filled USING (target, snapshot, identifier)
