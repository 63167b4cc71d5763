WITH added AS (
    SELECT * FROM (
        SELECT * FROM arrivals ANTI JOIN load_ledger USING (s3_key, s3_modified)
        WHERE s3_modified IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY s3_key, s3_modified ORDER BY received_at, arrival_seq) = 1
    ) JOIN owners USING (s3_key)
), waiting AS (
    SELECT id AS load_id, s3_key, s3_modified, table_id, is_cdc, created
    FROM load_ledger WHERE status = 'ready'
    UNION ALL SELECT NULL, s3_key, s3_modified, table_id, is_cdc, received_at FROM added
), polled AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, greatest(created - INTERVAL 1 MICROSECOND,
                                                      s3_modified + INTERVAL 30 SECOND))
              + INTERVAL 5 SECOND AS dispatched_at
    FROM waiting
), placed AS (
    SELECT p.*, string_split(p.s3_key, '/')[-1] AS identifier,
           'incoming__' || t.name || if(p.is_cdc, '__cdc', '') AS source_table,
           t.s3_prefix || if(p.is_cdc, '__cdc', '') AS target,
           strftime(coalesce((SELECT m.s3_modified FROM added m
                              WHERE m.is_marker AND m.table_id = p.table_id
                                AND m.received_at <= p.dispatched_at
                              ORDER BY m.received_at DESC, m.arrival_seq DESC LIMIT 1),
                             t.snapshot), '%Y%m%d%H%M%S') AS snapshot
    FROM polled p JOIN source_tables t ON t.id = p.table_id
), judged AS (
    SELECT *, source_table IN (SELECT table_name FROM catalog_columns)
              AND s3_key IN (SELECT s3_key FROM file_lines)
              AND coalesce(bad_lines, 0) = 0 AS is_ingested
    FROM placed LEFT JOIN file_verdicts USING (s3_key, source_table)
), filled AS (
    SELECT target, snapshot, identifier, coalesce(sum(data_lines), 0)::BIGINT AS total
    FROM (SELECT DISTINCT target, snapshot, identifier, s3_key, data_lines
          FROM judged WHERE is_ingested)
    GROUP BY ALL
)
SELECT load_id, s3_key, s3_modified, table_id, dispatched_at, snapshot,
       if(is_ingested, 'ingested', 'ingesting_error') AS status,
       if(is_ingested, total, NULL) AS partition_rows
FROM judged LEFT JOIN filled USING (target, snapshot, identifier)
