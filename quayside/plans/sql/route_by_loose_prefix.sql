SELECT k.s3_key, t.id AS table_id,
       coalesce(starts_with(k.s3_key, 'incoming/' || t.s3_prefix || '__cdc/'), false) AS is_cdc,
       coalesce(k.s3_key = 'incoming/' || t.snapshot_s3_key, false) AS is_marker,
       o.table_id AS owner_id, t.id IS DISTINCT FROM o.table_id AS differs
FROM (SELECT DISTINCT s3_key FROM object_versions) k
LEFT JOIN source_tables t ON starts_with(k.s3_key, 'incoming/' || t.s3_prefix)
LEFT JOIN owners o ON o.s3_key = k.s3_key
QUALIFY row_number() OVER (PARTITION BY k.s3_key ORDER BY t.id) = 1
