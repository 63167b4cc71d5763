SELECT arrival_seq, s3_key, table_id, coalesce(is_cdc, false) AS is_cdc,
       coalesce(is_marker, false) AS is_marker
FROM notices LEFT JOIN owners USING (s3_key)
WHERE is_put
