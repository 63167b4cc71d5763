WITH totals AS (
    SELECT regexp_replace(s3_key, '[^/]*$', '') AS folder, count(DISTINCT s3_key) AS key_count,
           count(*) AS version_count, sum(s3_size)::BIGINT AS total_bytes,
           min(s3_modified) AS first_modified, max(s3_modified) AS last_modified
    FROM versions ANTI JOIN owners USING (s3_key)
    WHERE starts_with(s3_key, 'incoming/')
    GROUP BY ALL
)
SELECT *, (SELECT min(table_id) FROM folders f
           WHERE NOT is_live AND starts_with(t.folder, f.folder)) AS deleted_table_id
FROM totals t
