WITH matched AS (
    SELECT arrival_seq, s3_key, coalesce(receipt_handle, '') <> '' AS acknowledged,
           (SELECT min(table_id) FROM folders WHERE starts_with(s3_key, folder)) AS lowest
    FROM notices
)
SELECT arrival_seq, s3_key,
       CASE WHEN NOT acknowledged THEN 'skipped'
            WHEN s3_key IS NULL THEN 'invalid_event'
            WHEN lowest IS NULL THEN 'unknown_table'
            ELSE 'queued' END AS outcome,
       CASE WHEN outcome = 'queued' THEN lowest END AS table_id, acknowledged
FROM matched
