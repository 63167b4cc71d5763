WITH loads AS (
    SELECT l.*, t.id IS NOT NULL AS is_registered, t.deleted IS NOT NULL AS is_deleted,
           o.table_id AS owner_id,
           min(l.id) OVER (PARTITION BY l.s3_key, s3_modified) AS first_id,
           max(s3_modified) OVER (PARTITION BY l.s3_key) AS last_write
    FROM load_ledger l
    LEFT JOIN source_tables t ON t.id = l.table_id
    LEFT JOIN owners o ON o.s3_key = l.s3_key
), findings AS (
    SELECT id, unnest([
        if(NOT is_registered, 'orphan', NULL),
        if(is_deleted, 'deleted_table', NULL),
        if(is_registered AND NOT is_deleted AND owner_id IS DISTINCT FROM table_id,
           'wrong_table', NULL),
        if(id > first_id, 'repeated_version', NULL),
        if(status NOT IN ('ready', 'ingesting', 'ingested', 'ingesting_error'),
           'unknown_status', NULL),
        if(status = 'ready' AND s3_modified < last_write, 'overtaken', NULL)
    ]) AS finding, table_id, s3_key
    FROM loads
)
SELECT * FROM findings WHERE finding IS NOT NULL
