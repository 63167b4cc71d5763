SELECT sample_id, sample_name, inserted_dtm, updated_dtm,
       strftime(table_snapshot, '%Y%m%d%H%M%S') AS snapshot, identifier
FROM sample_load_lines JOIN owners USING (s3_key)
WHERE is_good
