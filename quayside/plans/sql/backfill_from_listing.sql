SELECT v.s3_key, v.s3_modified, v.s3_size, table_id, is_cdc, 'ready' AS status,
       coalesce(m.s3_modified, table_snapshot) AS snapshot
FROM (SELECT * FROM versions ANTI JOIN load_ledger USING (s3_key, s3_modified)) v
JOIN owners o ON o.s3_key = v.s3_key
ASOF LEFT JOIN versions m ON m.s3_key = o.marker AND v.s3_modified >= m.s3_modified
