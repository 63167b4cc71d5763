WITH loads AS (
    SELECT table_id, is_cdc, s3_key FROM due_loads
    UNION
    SELECT table_id, is_cdc, s3_key FROM added_loads
    WHERE s3_modified < TIMESTAMP '2024-02-29 23:59:30'
), published AS (
    SELECT DISTINCT target, strftime(t.snapshot, '%Y%m%d%H%M%S') AS snapshot, s3_key, data_lines
    FROM loads
    JOIN folders USING (table_id, is_cdc)
    JOIN file_verdicts USING (s3_key, source_table)
    JOIN advanced_tables t ON t.id = table_id
    WHERE bad_lines = 0
)
SELECT target, snapshot, string_split(s3_key, '/')[-1] AS identifier,
       sum(data_lines)::BIGINT AS row_count
FROM published
GROUP BY ALL
