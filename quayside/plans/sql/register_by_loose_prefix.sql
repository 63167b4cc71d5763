WITH routes AS (
    SELECT s3_key, id AS table_id, snapshot AS table_snapshot,
           starts_with(s3_key, 'incoming/' || s3_prefix || '__cdc/') AS is_cdc,
           s3_key = 'incoming/' || snapshot_s3_key AS is_marker
    FROM (SELECT DISTINCT s3_key FROM notices)
    JOIN source_tables ON starts_with(s3_key, 'incoming/' || s3_prefix)
    QUALIFY row_number() OVER (PARTITION BY s3_key ORDER BY id) = 1
), added AS (
    SELECT *,
           coalesce(last_value(CASE WHEN is_marker THEN s3_modified END IGNORE NULLS)
                    OVER (PARTITION BY table_id ORDER BY arrival_seq), table_snapshot) AS snapshot
    FROM fresh_arrivals JOIN routes USING (s3_key)
)
SELECT n.arrival_seq, n.s3_key,
       CASE WHEN n.s3_key IS NULL THEN 'invalid_event'
            WHEN NOT n.is_put THEN 'ignored'
            WHEN r.s3_modified IS NULL THEN 'missing_object'
            WHEN o.table_id IS NULL THEN 'unknown_table'
            WHEN a.arrival_seq IS NULL THEN 'duplicate'
            ELSE 'registered' END AS outcome,
       a.table_id, a.is_cdc, a.s3_modified, a.s3_size, a.snapshot
FROM notices n
LEFT JOIN arrivals r ON r.arrival_seq = n.arrival_seq
LEFT JOIN routes o ON o.s3_key = n.s3_key
LEFT JOIN added a ON a.arrival_seq = n.arrival_seq
